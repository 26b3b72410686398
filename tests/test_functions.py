import itertools
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import settings
from tillwise.functions import arithmetic, bands, draws, parsing


def apply_column_function(spark, function, schema, rows):
    """Return the column function's result for each row, given as a tuple or a single value."""
    input_df = spark.createDataFrame(
        [r if isinstance(r, tuple) else (r,) for r in rows], schema
    )
    return [
        row[0]
        for row in input_df.select(function(*map(F.col, input_df.columns))).collect()
    ]


def assert_maps(spark, function, cases, schema="text string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, schema, cases))) == cases
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_parse_date_requires_valid_full_iso_date(either_mode):
    valid = [
        "2024-02-29",
        "  2024-02-29 ",
        "2024-02-29T23:30-05:00",
        "2024-02-29 any\ntext",
    ]
    invalid = [
        "2025-02-29",
        "2024-2-9",
        "2024",
        "29/02/2024",
        "0000-01-01",
        "2024-02-29\n",
        "",
    ]
    cases = dict.fromkeys(valid, date(2024, 2, 29)) | dict.fromkeys([*invalid, None])
    assert_maps(either_mode, parsing.parse_date, cases)


def test_parse_money_rounds_exactly_or_returns_null(either_mode):
    valid = {
        "12.505": "12.51",
        "-12.505": "-12.51",
        " 1.250000e+01 ": "12.50",
        "+.5": "0.50",
        "7.": "7",
        "0.00" + "4" + "9" * 50: "0",
        "0" * 60 + "1": "1",
        "9999999999.994": "9999999999.99",
        "0e99": "0",
        "1e-99999999999": "0",
    }
    too_large = ["9999999999.995", "1e999999999"]
    invalid = [*too_large, "$5", "1,50", "NaN", "inf", "\t5", "5\n", "٣", "."]
    cases = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_maps(either_mode, parsing.parse_money, cases)


def test_parse_integer_rounds_once_and_returns_null_on_overflow(either_mode):
    cases = {"4.0": 4, "2.5": 3, "-2.5": -3, "2.495": 2, "2147483647.4": 2**31 - 1}
    cases |= dict.fromkeys(["2147483647.5", "3000000000", "three", "4/5"])
    assert_maps(either_mode, parsing.parse_integer, cases)


def test_parse_flag_accepts_only_ascii_true_or_false(either_mode):
    cases = {"TRUE": True, " fAlse ": False} | dict.fromkeys(
        ["yes", "1", "t", "falſe", "true\n"]
    )
    assert_maps(either_mode, parsing.parse_flag, cases)


def test_each_line_break_character_is_replaced_with_space(spark):
    assert_maps(spark, parsing.single_line, {"a\r\nb\tc": "a  b\tc", None: None})


def test_rounded_ratio_matches_rational_arithmetic(spark):
    rng = random.Random(0)
    cases = [(rng.randrange(-(10**6), 10**6), rng.randrange(1, 9)) for _ in range(200)]
    for count in (2 * 10**7, 2 * 10**13):
        for cents in (10**18, 10**18 + 1):
            midpoint = cents * count + count // 2
            cases += [
                (sign * (midpoint + offset), count)
                for sign in (1, -1)
                for offset in (-1, 0, 1)
            ]
    rows = [(Decimal(f"{cents}e-2"), count) for cents, count in cases]
    actual = apply_column_function(
        spark, arithmetic.rounded_ratio, "amount decimal(37,2), count long", rows
    )
    assert actual == [Decimal(f"{round(Fraction(*case))}e-2") for case in cases]


def test_rounded_ratio_supports_half_away_from_zero(spark):
    def round_ratio(a, b):
        return arithmetic.rounded_ratio(a, b, 1, arithmetic.HALF_AWAY_FROM_ZERO)

    cases = {
        (1, 4): Decimal("0.3"),
        (-1, 4): Decimal("-0.3"),
        (1, 0): None,
        (None, 1): None,
    }
    assert_maps(spark, round_ratio, cases, "a long, b long")


def test_mean_of_ratios_detects_rounding_tie_despite_float_error(spark):
    ratios_df = spark.createDataFrame([(10.03 / 3,), (20.00 / 3,)], "value double")
    assert ratios_df.agg(arithmetic.rounded_mean_of_ratios("value")).first()[
        0
    ] == Decimal("5.00")


@pytest.mark.parametrize(
    "band, cases",
    [
        (
            bands.value_tier,
            {5000: "Platinum", 4999.99: "Gold", 1000: "Silver", 499.99: "Basic"},
        ),
        (
            bands.risk_band,
            {0.8: "Critical", 0.6: "High", 0.59: "Medium", 0.2: "Low", 0: "Very Low"},
        ),
        (
            bands.performance_band,
            {5e4: "High Performer", 0.01: "Low Performer", -1: "No Sales"},
        ),
        (
            bands.rating_band,
            {4.5: "Excellent", 3: "Below Average", 0.5: "Poor", 0: "No Ratings"},
        ),
        (
            bands.market_band,
            {1e6: "Top Market", 1e5: "Growth Market", 99_999: "Emerging Market"},
        ),
    ],
)
def test_band_lower_bounds_are_inclusive(spark, band, cases):
    assert_maps(
        spark, band, {float(value): label for value, label in cases.items()}, "v double"
    )


def test_action_priority_picks_most_urgent_match_except_in_legacy_mode(spark):
    schema = "risk int, value int"
    cases = {
        (70, 1000): "Immediate Action",
        (70, 999): "Proactive Outreach",
        (99, 499): "Monitor Closely",
        (29, 9000): "Standard Tracking",
    }
    assert_maps(spark, bands.action_priority, cases, schema)
    legacy = apply_column_function(
        spark, lambda *cols: bands.action_priority(*cols, legacy=True), schema, cases
    )
    assert legacy == ["Monitor Closely"] * 3 + ["Standard Tracking"]


def test_every_rfm_score_combination_has_a_segment(spark):
    scores = [*itertools.product(range(1, 6), repeat=3), (None, 5, 5)]
    segments = dict(
        zip(
            scores,
            apply_column_function(
                spark, bands.rfm_segment, "r int, f int, m int", scores
            ),
        )
    )
    segment_counts = {
        name: list(segments.values()).count(name) for name in segments.values()
    }
    assert segment_counts == {
        "VIP Champions": 8,
        "Loyal Customers": 22,
        "Big Spenders": 30,
        "At Risk": 6,
        "New Customers": 12,
        "Promising": 21,
        "Standard Customers": 26,
        "Unclassified": 1,
    }


def test_cluster_name_uses_first_matching_rule(spark):
    cases = {
        (3000, 1, 1): "Premium Customers",
        (1500, 5, 1): "Loyal Regulars",
        (1500, 4, 60): "Recent Shoppers",
        (1499, 3, 61): "Frequent Buyers",
        (2999, 2, 61): "Occasional Customers",
    }
    assert_maps(
        spark, bands.cluster_name, cases, "revenue int, orders int, recency int"
    )


def test_random_draws_are_uniform_and_independent(spark):
    key = F.col("id")
    samples_df = spark.range(50_000).select(
        draws.uniform_draw(key, 1, "x").alias("a"),
        draws.uniform_draw(key, 2, "x").alias("b"),
    )
    summary_df = samples_df.selectExpr("min(a)", "max(a)", "avg(a)", "corr(a, b)")
    minimum, maximum, mean, correlation = summary_df.first()
    assert 0 <= minimum < 0.001 and 0.999 < maximum < 1
    assert abs(mean - 0.5) < 0.01 and abs(correlation) < 0.02
