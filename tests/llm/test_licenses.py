"""Tests for license detection. All projects and notices are synthetic."""

import math
import textwrap
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    FRAGMENTED_EXECUTION_CONF,
    documents,
    generate_text,
    sorted_rows,
)
from tests.support import settings
from tillwise.llm import licenses
from tillwise.llm.license_templates import PASSAGES, ALL_RIGHTS_RESERVED, TEMPLATES

MIT = PASSAGES["MIT"]
APACHE = PASSAGES["Apache-2.0"]
ISC = PASSAGES["ISC"]


def detect(spark, texts):
    docs = documents(spark, list(enumerate(texts)))
    rows = docs.select("doc_id", licenses.fit_license_matcher(docs).detect()).collect()
    return [detection for _, detection in sorted(rows)]


def test_detects_every_template_in_a_comment_at_any_offset(spark):
    def embed_in_comment(index, template):
        comment = textwrap.indent(textwrap.fill(template, 30), " * ")
        return f"{generate_text(index, index * 9)}\n/* (c) Someone\n{comment}\n */\n{generate_text(0, 30)}"

    detections = detect(
        spark,
        [embed_in_comment(n, template) for n, (_, template) in enumerate(TEMPLATES)],
    )
    assert [detection.license for detection in detections] == [
        name for name, _ in TEMPLATES
    ]


def test_prefers_header_over_mention_and_ignores_ordinary_text(spark):
    expected_by_text = {
        f"All rights reserved. {generate_text(1, 40)} {APACHE}": "Apache-2.0",
        MIT.replace("free of charge", "gratis").replace("sell", "rent"): "MIT",
        f"{generate_text(2, 30_000)}\nThis work is licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Example License.": None,
        "A copy of the report is in the terms of the contract, version 2.0 of the plan.": None,
        "She studied at MIT and lost her driving license.": None,
        "You may not use the lift. Without limitation, you can redistribute the leaflets.": None,
    }
    assert [detection.license for detection in detect(spark, expected_by_text)] == list(
        expected_by_text.values()
    )


def test_distinguishes_similar_licenses(spark):
    expected_by_text = {
        PASSAGES["LGPL-2.0"].replace("program", "library"): "LGPL-2.0",
        PASSAGES["LGPL-2.1"].replace("program", "library"): "LGPL-2.1",
        PASSAGES["GPL-2.0"].replace(" of the License,", ","): "GPL-2.0",
        PASSAGES["GFDL-1.3"].partition(";")[0]: "GFDL-1.3",
        "The pictures are licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
        "The pictures are licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        "The article is released under CC BY-SA 3.0.": "CC-BY-SA-3.0",
    }
    assert [detection.license for detection in detect(spark, expected_by_text)] == list(
        expected_by_text.values()
    )


@pytest.mark.parametrize("gap", [0, 3, 200])
def test_detects_all_notices_regardless_of_gap(spark, gap):
    mit_notice = "Licensed under the MIT License."
    cc_nc_notice = "Licensed under CC BY-NC 4.0."
    expected_by_notices = {
        ("All rights reserved.", mit_notice): {"MIT", ALL_RIGHTS_RESERVED},
        (APACHE, cc_nc_notice): {"Apache-2.0", "CC-BY-NC-4.0"},
        (mit_notice, "Licensed under the ISC License.", mit_notice): {"MIT", "ISC"},
        (cc_nc_notice, "Licensed under CC BY-SA 3.0."): {
            "CC-BY-NC-4.0",
            "CC-BY-SA-3.0",
        },
        (cc_nc_notice, "Licensed under CC BY-NC-SA 4.0."): {
            "CC-BY-NC-4.0",
            "CC-BY-NC-SA-4.0",
        },
        (PASSAGES["GPL-2.0"], PASSAGES["GPL-3.0"]): {"GPL-2.0", "GPL-3.0"},
        (MIT, APACHE, ISC): {"MIT", "Apache-2.0", "ISC"},
    }
    rows = list(
        enumerate(
            f" {generate_text(1, gap)} ".join(notices)
            for notices in expected_by_notices
        )
    )
    files_df = documents(spark, rows).withColumns(
        {"project": F.lit("p"), "path": F.lit("a.py")}
    )
    actual = sorted(
        licenses.scan_licenses(
            files_df, licenses.fit_license_matcher(files_df)
        ).collect()
    )
    assert [row.license for row in actual[:2]] == ["MIT", "Apache-2.0"]
    assert [sorted(row.licenses) for row in actual] == list(
        map(sorted, expected_by_notices.values())
    )
    assert all(row.licenses[0] == row.license for row in actual)


def test_inherits_all_licenses_from_nearest_directory(spark):
    cases = [
        (0, "LICENSE", PASSAGES["GPL-3.0"]),
        (1, "lib/LICENSE", f"{APACHE} Released under the ISC License."),
        (2, "lib/LICENSE-MIT", MIT),
        (3, "lib/a.py", "code"),
        (4, "b.py", "All rights reserved. Licensed under the MIT License."),
    ]
    files_df = spark.createDataFrame(
        cases, "doc_id long, path string, text string"
    ).coalesce(2)
    files_df = files_df.withColumn("project", F.lit("p"))
    actual = sorted(
        licenses.scan_licenses(
            files_df, licenses.fit_license_matcher(files_df)
        ).collect()
    )
    assert (actual[3].licenses, actual[3].effective_licenses) == (
        [],
        ["Apache-2.0", "ISC", "MIT"],
    )
    assert (actual[4].effective_license, actual[4].effective_licenses) == (
        "MIT",
        ["MIT", ALL_RIGHTS_RESERVED],
    )


def test_similarity_matches_tf_idf_cosine(spark):
    texts = [MIT[:480], ISC, "of the"]

    def count_bigrams(text):
        return Counter(pairwise(brute_force.letter_words(text)))

    def build_tf_idf_vector(text):
        license_names = {name for name, _ in TEMPLATES}
        weights = {}
        for term, count in count_bigrams(text).items():
            if licenses_with_term := {
                name for name, template in TEMPLATES if term in count_bigrams(template)
            }:
                corpus_idf = 1 + math.log(
                    4 / (1 + sum(term in count_bigrams(other) for other in texts))
                )
                license_idf = 1 + math.log(
                    (1 + len(license_names)) / (1 + len(licenses_with_term))
                )
                weights[term] = math.log2(1 + count) * corpus_idf * license_idf
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    template_vector = build_tf_idf_vector(MIT)
    cosine = sum(
        weight * template_vector[term]
        for term, weight in build_tf_idf_vector(texts[0]).items()
    )
    assert detect(spark, texts)[0] == ("MIT", pytest.approx(cosine, abs=1e-6))


def test_files_inherit_from_nearest_license_file_in_same_project(spark):
    cases = [
        ("p", "LICENSE", MIT, "MIT", "LICENSE"),
        ("p", "a.py", "code", "MIT", "LICENSE"),
        ("p", "a.py", "code", "MIT", "LICENSE"),
        ("p", "lib/COPYING.txt", APACHE, "Apache-2.0", "lib/COPYING.txt"),
        ("p", "lib/licence.md", ISC, "ISC", "lib/licence.md"),
        ("p", "./lib//deep/er/b.py", None, "Apache-2.0", "lib/COPYING.txt"),
        ("p", "lib/deep/LICENSE", "to be decided", "Apache-2.0", "lib/COPYING.txt"),
        ("p", "library/license.py", f"# {ISC}", "ISC", "library/license.py"),
        ("p", "library/c.py", "", "MIT", "LICENSE"),
        ("p", "", "code", "MIT", "LICENSE"),
        ("p", None, "code", None, None),
        ("p/lib", "d.py", "code", None, None),
        (None, "LICENSE", ISC, "ISC", "LICENSE"),
        (None, "e.py", "code", None, None),
    ]
    schema = "project string, path string, text string, folder string, nearest string"
    files_df = (
        spark.createDataFrame(cases, schema).withColumn("doc_id", F.lit(1)).coalesce(2)
    )
    with settings(spark, FRAGMENTED_EXECUTION_CONF):
        scanned_df = licenses.scan_licenses(
            files_df, licenses.fit_license_matcher(files_df)
        )
        actual = scanned_df.select(
            "project", "path", "effective_license", "declared_in"
        ).collect()
    assert sorted_rows(actual) == sorted_rows((*case[:2], *case[3:]) for case in cases)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_have_no_license(spark, rows):
    files_df = documents(spark, rows).withColumns(
        {"project": F.lit("p"), "path": F.lit("LICENSE")}
    )
    scanned_df = licenses.scan_licenses(
        files_df, licenses.fit_license_matcher(files_df)
    )
    actual = scanned_df.select(
        "doc_id", "license", "similarity", "effective_license"
    ).collect()
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, None, None, None) for doc_id, _ in rows
    )
