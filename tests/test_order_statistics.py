import random
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import NO_BROADCAST_CONF, settings
from tillwise.operators.quantiles import exact_quantiles
from tillwise.operators.ranking import with_running_totals
from tillwise.operators.scoring import ScoreSpec, build_score_columns, with_group_scores

SCORES = {"up": ScoreSpec("v"), "down": ScoreSpec("v", ascending=False)}
# Each case is (input values, expected ascending scores, expected descending scores).
SCORE_CASES = {
    "constant": ([7, 7], [5, 5], [5, 5]),
    "three values": ([10, 20, 30, None], [2, 4, 5, None], [5, 4, 2, None]),
    "five values": (
        [1] * 9 + [2, 3, 4, 5],
        [1] * 9 + [2, 3, 4, 5],
        [5] * 9 + [4, 3, 2, 1],
    ),
    "quintiles": (
        list(range(1, 12)),
        [1, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5],
        [5, 5, 5, 4, 4, 3, 3, 2, 2, 1, 1],
    ),
    "merged edges": (
        [1, 1, 1, 2, 2, 2, 3, 3, 4, 5, 9],
        [1, 1, 1, 1, 1, 1, 2, 2, 3, 4, 4],
        [4, 4, 4, 4, 4, 4, 3, 3, 2, 1, 1],
    ),
    None: ([1, 2, 3, 4, 5] + [6] * 40, [1] * 45, [1] * 45),
}


@pytest.mark.parametrize("resolution", [1, 256])
def test_quantiles_match_numpy_per_group(spark, resolution):
    rng = random.Random(3)
    groups = {
        None: [rng.gauss(0, 1e4) for _ in range(2000)],
        "tied": [float(rng.choice([0, 0, 0, 1, 2, 50])) for _ in range(301)],
        "tiny": [rng.random() * 1e-9 for _ in range(50)],
        "alone": [-4.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    percentiles = [0, 1, 30, 50, 75, 99, 100]
    df = spark.createDataFrame([*rows, ("no values", None)], "name string, v double")
    actual = exact_quantiles(df, ["v"], percentiles, ["name"], 4, resolution).collect()
    assert {row.name: row.few_values for row in actual} == {
        None: None,
        "tied": [0, 1, 2, 50],
        "tiny": None,
        "alone": [-4],
    }
    for row in actual:
        np.testing.assert_allclose(
            row.quantiles, np.percentile(groups[row.name], percentiles), 1e-12
        )


def test_decimal_quantiles_are_exact(spark):
    base = Decimal(10**18)
    df = spark.createDataFrame([(base,), (base + Decimal("0.01"),)], "v decimal(22,2)")
    assert exact_quantiles(df, ["v"], [20]).first().quantiles == [
        base + Decimal("0.002")
    ]


@pytest.mark.parametrize("case", SCORE_CASES)
def test_tied_values_get_equal_scores(spark, case):
    df = spark.createDataFrame([(value,) for value in SCORE_CASES[case][0]], "v int")
    assert df.withColumns(build_score_columns(df, SCORES)).collect() == list(
        zip(*SCORE_CASES[case])
    )


def test_groups_are_scored_independently(spark):
    expected = [
        (case, *row) for case, columns in SCORE_CASES.items() for row in zip(*columns)
    ]
    df = spark.createDataFrame([row[:2] for row in expected], "name string, v int")
    actual = with_group_scores(df, SCORES, ["name"]).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_running_totals_accumulate_across_partitions_and_ties(spark):
    rng = random.Random(5)
    rows = [(key, rng.choice([0, 0, rng.randrange(-50, 500)])) for key in range(3000)]
    sum_exprs = {"place": F.lit(1), "so_far": F.col("amount")}
    with settings(spark, NO_BROADCAST_CONF):
        df = spark.createDataFrame(rows, "key int, amount int")
        actual = (
            with_running_totals(df, [F.desc("amount"), "key"], sum_exprs)
            .orderBy("place")
            .collect()
        )
    rows.sort(key=lambda row: (-row[1], row[0]))
    assert [(row.place, row.key) for row in actual] == list(
        enumerate((key for key, _ in rows), 1)
    )
    assert [row.so_far for row in actual] == list(
        accumulate(amount for _, amount in rows)
    )
    assert {(row.place_overall, row.so_far_overall) for row in actual} == {
        (3000, actual[-1].so_far)
    }
