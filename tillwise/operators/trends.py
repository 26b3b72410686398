"""Time-series aggregations of completed sales: monthly trends and trailing distinct buyers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import money_sum, safe_divide, sum_or_zero
from tillwise.functions.ids import with_packed_ids
from tillwise.functions.rules import is_completed
from tillwise.functions.sketches import distinct_sketch, merge_group_key
from tillwise.operators.joins import join_dimensions

# Categories with a dedicated revenue column in the monthly trends.
CATEGORY_COLUMNS = {
    "Electronics": "electronics_revenue",
    "Clothing": "clothing_revenue",
    "Home & Kitchen": "home_kitchen_revenue",
    "Books": "books_revenue",
    "Sports": "sports_revenue",
}


def monthly_sales(
    sales: DataFrame, products: DataFrame, typical: DataFrame | None = None
) -> DataFrame:
    """Return dated, completed sales of known products, adding `category` and `month_date`."""
    dated_sales = sales.filter(is_completed() & F.col("order_date").isNotNull())
    dimensions = {"product_id": products.select("product_id", "category")}
    return join_dimensions(dated_sales, dimensions, typical=typical).withColumn(
        "month_date", F.trunc("order_date", "month")
    )


def additive_aggregates(
    categories: Mapping[str, str] = CATEGORY_COLUMNS, withdrawn: Column | None = None
) -> list[Column]:
    """Return the additive aggregates over `monthly_sales`. `withdrawn` rows are subtracted."""

    def apply_sign(value: Column) -> Column:
        return (
            value if withdrawn is None else F.when(withdrawn, -value).otherwise(value)
        )

    sign = apply_sign(F.lit(1))
    amount = apply_sign(F.col("total_amount"))
    return [
        F.sum(sign).alias("total_transactions"),
        sum_or_zero(F.when(amount.isNotNull(), sign)).alias("priced_transactions"),
        money_sum(amount).alias("monthly_revenue"),
        sum_or_zero(apply_sign(F.col("quantity").cast("long"))).alias(
            "total_units_sold"
        ),
        *_category_revenue_aggregates(amount, categories),
    ]


def _category_revenue_aggregates(
    amount: Column, categories: Mapping[str, str]
) -> list[Column]:
    return [
        money_sum(F.when(F.col("category") == category, amount)).alias(name)
        for category, name in categories.items()
    ]


def build_trends_from_totals(
    totals: DataFrame, categories: Mapping[str, str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Build the trends from one row per month of `additive_aggregates` and `unique_customers`.

    Growth is measured against the previous month that has sales.
    """

    def mom_growth_pct(name: str) -> Column:
        return (
            safe_divide(name, F.lag(name).over(Window.orderBy("month_date"))) - 1
        ) * 100

    return totals.select(
        "month_date",
        F.year("month_date").alias("year"),
        F.month("month_date").alias("month_number"),
        "total_transactions",
        "monthly_revenue",
        safe_divide("monthly_revenue", "priced_transactions").alias("avg_order_value"),
        "total_units_sold",
        "unique_customers",
        *categories.values(),
        mom_growth_pct("monthly_revenue").alias("revenue_mom_growth"),
        mom_growth_pct("unique_customers").alias("customer_mom_growth"),
        F.date_format("month_date", "yyyy-MM").alias("year_month"),
    )


def monthly_trends(
    sales: DataFrame,
    products: DataFrame,
    categories: Mapping[str, str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Compute volume, revenue by category and growth for each month that has sales.

    Grouping sets aggregate sales per category and per customer in one pass. Categories are pivoted
    only after the shuffle; a distinct count would shuffle those columns for every customer.
    """
    grouping_sets = [["month_date", "category"], ["month_date", "customer_id"]]

    def category_level_value(name: str) -> Column:
        return F.when(F.col("by_category"), F.col(name))

    count_cols = ("total_transactions", "priced_transactions", "total_units_sold")
    totals = (
        monthly_sales(with_packed_ids(sales, "customer_id"), products)
        .groupingSets(grouping_sets, "month_date", "category", "customer_id")
        .agg(
            (F.grouping("category") == 0).alias("by_category"), *additive_aggregates({})
        )
        .groupBy("month_date")
        .agg(
            *(F.sum(category_level_value(name)).alias(name) for name in count_cols),
            money_sum(category_level_value("monthly_revenue")).alias("monthly_revenue"),
            *_category_revenue_aggregates(F.col("monthly_revenue"), categories),
            F.count("customer_id").alias("unique_customers"),
        )
    )
    return build_trends_from_totals(totals, categories)


def approx_trailing_buyers(
    sales: DataFrame, products: DataFrame, window_sizes: Sequence[int] = (3, 12)
) -> DataFrame:
    """Estimate distinct buyers per category for each month and its trailing windows.

    Window sizes are in months and include the current month. Sales are scanned once; the trailing
    windows merge the monthly HyperLogLog sketches.
    """
    monthly_sketches = (
        monthly_sales(sales, products)
        .groupBy("category", "month_date", merge_group_key())
        .agg(
            F.count("*").alias("orders"), distinct_sketch("customer_id").alias("buyers")
        )
        .groupBy("category", "month_date")
        .agg(
            F.sum("orders").alias("order_count"),
            F.hll_union_agg("buyers").alias("buyers"),
        )
    )
    category_window = Window.partitionBy("category").orderBy(month_index("month_date"))

    def estimate_trailing_buyers(num_months: int) -> Column:
        merged_sketch = F.hll_union_agg("buyers").over(
            category_window.rangeBetween(1 - num_months, 0)
        )
        return F.hll_sketch_estimate(merged_sketch).alias(f"buyers_{num_months}_months")

    return monthly_sketches.select(
        "category",
        "month_date",
        "order_count",
        F.hll_sketch_estimate("buyers").alias("buyers_month"),
        *map(estimate_trailing_buyers, window_sizes),
    )


def month_index(date_col: str) -> Column:
    """Return a date's month as an integer that is consecutive across years."""
    return F.year(date_col) * 12 + F.month(date_col)
