import math
from bisect import bisect_left
from collections import Counter
from fractions import Fraction

import pytest

from tests.support import to_sorted_tuples
from tillwise.models import drift
from tillwise.models.inputs import CHURN_FEATURES
from tillwise.plans import loading
from tillwise.queries import REFRESH_DATE, REPORT_DATE
from tillwise.queries.clusters import feature_drift
from tillwise.scratch import materialize
from tillwise.sources.dataset import read_raw_tables, read_shop
from tillwise.sources.warehouse import Warehouse


def rounded_feature_value(row, feature):
    value = {
        "avg_order_value": Fraction(row.total_revenue) / max(row.priced_orders, 1),
        "purchase_frequency": Fraction(
            30 * row.total_orders, row.customer_lifetime_days or 10**18
        ),
    }.get(feature, Fraction(row[feature]))
    return round(value, 6)


def brute_force_drift(baseline, current):
    for feature in sorted(CHURN_FEATURES):
        old, new = (
            sorted(rounded_feature_value(row, feature) for row in rows)
            for rows in (baseline, current)
        )
        edges = sorted(
            {old[math.ceil(len(old) * quintile / 5) - 1] for quintile in range(1, 5)}
        )
        counts = [
            Counter(bisect_left(edges, value) for value in values)
            for values in (old, new)
        ]
        bins = range(len(edges) + 1)
        proportions = [
            [(c[i] + 0.5) / (c.total() + len(bins) / 2) for c in counts] for i in bins
        ]
        psi = sum((q - p) * math.log(q / p) for p, q in proportions)
        for i, edge in enumerate([*map(float, edges), None]):
            yield feature, i + 1, edge, counts[0][i], counts[1][i], pytest.approx(psi)


@pytest.mark.parametrize("shop", ["sample", "awkward"])
def test_drift_matches_brute_force_reference(request, spark, shop):
    data_dir = request.getfixturevalue(f"{shop}_dir")
    warehouse = Warehouse.temporary(spark, data_dir)
    baseline = drift.build_model_inputs(warehouse.shop(), REPORT_DATE).collect()
    loading.merge_deliveries(warehouse, read_raw_tables(spark, data_dir))
    current = drift.build_model_inputs(warehouse.shop(), REFRESH_DATE).collect()
    assert to_sorted_tuples(feature_drift(spark, data_dir)) == list(
        brute_force_drift(baseline, current)
    )


def test_identical_inputs_have_zero_drift_and_empty_inputs_have_no_bins(
    spark, tiny_dir
):
    inputs_df = drift.build_model_inputs(read_shop(spark, tiny_dir), REPORT_DATE)
    assert {
        row.stability_index
        for row in drift.compute_feature_drift(inputs_df, inputs_df).collect()
    } == {0}
    assert drift.compute_feature_drift(inputs_df, inputs_df.limit(0)).isEmpty()
    assert drift.compute_feature_drift(inputs_df.limit(0), inputs_df).isEmpty()


def test_baseline_is_not_rescanned_for_bin_counts(spark, tiny_dir):
    current_df = drift.build_model_inputs(read_shop(spark, tiny_dir), REFRESH_DATE)
    baseline_df = materialize(current_df.union(current_df))
    drift_df = drift.compute_feature_drift(baseline_df, current_df)
    assert set(drift_df.inputFiles()) == set(current_df.inputFiles())
    assert to_sorted_tuples(drift_df) == list(
        brute_force_drift(baseline_df.collect(), current_df.collect())
    )
