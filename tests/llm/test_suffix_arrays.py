from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwise.llm import suffix_arrays

property_test_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
word_id_lists = st.lists(st.sampled_from([0, 1, 1, 1, 2, 2, 3]), max_size=40).map(
    lambda w: w + [0]
)


def suffix(words, start):
    return words[start : words.index(0, start)]


@property_test_settings
@given(word_id_lists)
def test_word_suffix_array_is_sorted(words):
    suffix_array = suffix_arrays.build_word_suffix_array(np.array(words)).tolist()
    assert sorted(suffix_array) == [start for start, word in enumerate(words) if word]
    assert [suffix(words, start) for start in suffix_array] == sorted(
        suffix(words, s) for s in suffix_array
    )


@property_test_settings
@given(word_id_lists, word_id_lists, st.integers(1, 3))
def test_search_finds_all_maximal_matches_without_false_positives(
    words, probes, min_length
):
    suffix_array = suffix_arrays.build_word_suffix_array(np.array(words))
    ranges = suffix_arrays.find_longest_matches(
        np.array(words),
        suffix_array,
        np.array(probes),
        np.full(len(probes), min_length),
    )
    actual = {
        (probe, start, length)
        for probe, length, low, high in ranges
        for start in suffix_array[low:high]
    }
    all_matches = {
        (probe, start, length)
        for probe in range(len(probes))
        for start in range(len(words))
        if (length := len(commonprefix([suffix(probes, probe), suffix(words, start)])))
        >= min_length
    }
    maximal_matches = {
        (p, start, n)
        for p, start, n in all_matches
        if not probes[p - 1] == words[start - 1] != 0
    }
    assert maximal_matches <= actual <= all_matches


@property_test_settings
@given(st.text("ab\0", min_size=6, max_size=60).map(str.encode), st.integers(1, 6))
def test_longest_previous_factors_match_brute_force(text, min_length):
    windows = [text[start : start + 6] for start in range(len(text) - 5)]
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(len(windows))
    suffix_array, lcp = suffix_arrays.build_byte_suffix_array(data, starts, 6)
    lengths, sources = suffix_arrays.longest_previous_factors(
        suffix_array, lcp, min_length
    )
    for start, window in enumerate(windows):
        longest_match = max(
            (len(commonprefix([window, other])) for other in windows[:start]), default=0
        )
        if longest_match < min_length:
            assert (lengths[start], sources[start]) == (0, -1)
        else:
            assert (
                lengths[start]
                == longest_match
                == len(commonprefix([window, windows[sources[start]]]))
            )
            assert sources[start] < start
