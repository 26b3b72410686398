"""Secret scanning tests. All keys and passwords in this module are fake."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_rows
from tillwise.llm import queries, randomness
from tillwise.llm.texts import Texts

KNOWN_PATTERN_TEXTS = [
    'é😀 Api_Key" = "0123456789abcdef0123" and PASSWD:short token=token=abcdefghij',
    "secret: elevenchars, secret: twelve.chars ſecret=abcdefghijkl toKen=abcdefghijkl",
    "AKIA0000000000000 AKIA00000000000000 xAKIAAKIA0000000000y",
    "aaaaaaaaaaaaaaa zaaaaaaaaaaaaaaaaz password=\nabcdefghijklmn token",
    "=abcdefghijklmnop token=token: abcdefghijklmnop",
]
CODE_IDENTIFIERS = """getCustomerAccountBalanceById AbstractSingletonProxyFactoryBean internationalizations
    MAXIMUM_RETRY_COUNT_EXCEEDED src/main/java/org/example/service test_that_sales_are_loaded
    Donaudampfschifffahrtsgesellschaft 2024-01-15T10-00-00-backup ABCDEFGHIJKLMNOPQRSTUVWXYZ234567
    ------------------------ DEADBEEF00000000DEADBEEF00000000""".split()


def generate_keys(encoding, length, count):
    rng = random.Random(length)
    return [
        "".join(rng.choices(randomness.ENCODINGS[encoding], k=length))
        for _ in range(count)
    ]


def run_randomness_tests(tokens):
    texts = Texts.of(pa.array(tokens))
    return randomness.run_test_battery(texts, randomness.infer_encodings(texts))


@pytest.mark.parametrize("encoding", randomness.ENCODINGS)
def test_random_tokens_have_approximately_uniform_p_values(encoding):
    tokens = generate_keys(encoding, 200, 2000)
    inferred = randomness.infer_encodings(Texts.of(pa.array(tokens)))
    assert list(randomness.ENCODINGS)[int(np.median(inferred))] == encoding
    p_values = randomness.combine_p_values(run_randomness_tests(tokens))
    assert (p_values < 0.01).mean() < 0.02 and 0.4 < (p_values < 0.5).mean() < 0.6


def test_each_randomness_test_detects_its_target_pattern():
    tokens = ["0001" * 12, "0123456789abcdef" * 3, "0f1e2d3c4b5a6978" * 3]
    biased, sequential, alternating = run_randomness_tests(tokens).T
    assert biased[0] < 1e-6 < 0.9 < sequential[0]
    assert sequential[3] < 1e-4 and alternating[2] < 1e-6
