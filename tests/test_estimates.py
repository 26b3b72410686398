"""Check the approximate queries against exact results."""

import numpy as np
import pytest

from tests.support import sql, to_sorted_tuples
from tillwise.queries import customers, dashboards, quality, sql_parts


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


def is_near(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_approx_column_cardinality_is_within_tolerance(spark, folder):
    actual_rows = to_sorted_tuples(quality.approx_column_cardinality(spark, folder))
    assert len(actual_rows) == 39
    for table, name, non_null_count, estimate in actual_rows:
        [exact] = to_sorted_tuples(
            sql(folder, f"SELECT count({name}), count(DISTINCT {name}) FROM {table}")
        )
        assert non_null_count == exact[0] and is_near(estimate, exact[1]), (table, name)


def test_approx_rolling_unique_customers_are_within_tolerance(spark, folder):
    exact_sql = f"""
    WITH sales AS (
        SELECT category, customer_id, date_trunc('month', order_date)::DATE AS month
        FROM {sql_parts.COMPLETED_SALES} JOIN shop_products USING (product_id) WHERE month IS NOT NULL)
    SELECT m.category, m.month, count(*) FILTER (s.month = m.month),
        count(DISTINCT customer_id) FILTER (s.month = m.month),
        count(DISTINCT customer_id) FILTER (date_diff('month', s.month, m.month) < 3),
        count(DISTINCT customer_id) FILTER (date_diff('month', s.month, m.month) < 12)
    FROM (SELECT DISTINCT category, month FROM sales) m
    JOIN sales s ON s.category IS NOT DISTINCT FROM m.category AND s.month <= m.month
    GROUP BY ALL"""
    actual_rows = to_sorted_tuples(dashboards.approx_unique_customers(spark, folder))
    for actual, expected in zip(
        actual_rows, to_sorted_tuples(sql(folder, exact_sql)), strict=True
    ):
        assert actual[:3] == expected[:3] and all(
            map(is_near, actual[3:], expected[3:])
        )


def test_approx_quantile_edges_are_within_tolerance(spark, folder):
    active_customers = sql(folder, f"FROM {sql_parts.active_customers()}")
    edges = to_sorted_tuples(customers.approx_rfm_edges(spark, folder))
    assert len(edges) == (18 if active_customers.num_rows else 0)
    for measure, percentile, count, edge in edges:
        values = np.array(active_customers[measure].to_pylist(), dtype=float)
        assert count == len(values)
        assert (values < edge).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (values <= edge).sum() >= (percentile / 100 - 0.001) * count - 1
