"""Business summary reports.

The `legacy` flag, where available, reproduces older reports whose metrics were weighted or
inflated by join fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import (
    HALF_AWAY_FROM_ZERO,
    money_sum,
    safe_divide,
    rounded_mean,
    rounded_ratio,
    sum_or_zero,
)
from tillwise.functions.ids import with_packed_ids
from tillwise.functions.rules import is_completed
from tillwise.operators.combining import combine_summaries
from tillwise.operators.products import legacy_inflation_factors, product_totals
from tillwise.operators.ranking import top_n_per_group
from tillwise.schemas import MONEY, MONEY_SUM, Shop


def business_summary(shop: Shop) -> DataFrame:
    """Summarize row counts, revenue, order value, completion rate and mean rating in one row."""
    revenue = F.when(is_completed(), F.col("total_amount"))
    completion_pct = rounded_ratio(
        F.count_if(is_completed()) * 100, F.count("*"), 1, HALF_AWAY_FROM_ZERO
    )
    count_columns = ["product_count", "customer_count", "sale_count", "review_count"]
    return combine_summaries(
        shop.products.agg(F.count("*").alias("product_count")),
        shop.customers.agg(F.count("*").alias("customer_count")),
        shop.sales.agg(
            F.count("*").alias("sale_count"),
            F.sum(revenue).alias("total_revenue"),
            rounded_mean(revenue, 2, HALF_AWAY_FROM_ZERO).alias("avg_order_value"),
            completion_pct.cast("decimal(4,1)").alias("completion_pct"),
        ),
        review_preview(shop.reviews).withColumnRenamed("total_reviews", "review_count"),
    ).select(
        *count_columns,
        sum(map(F.col, count_columns)).alias("total_records"),
        "total_revenue",
        "avg_order_value",
        "completion_pct",
        "avg_rating",
    )


def review_preview(reviews: DataFrame) -> DataFrame:
    """Return the total review count, verified review count and mean rating."""
    return reviews.agg(
        F.count("*").alias("total_reviews"),
        F.count_if("verified_purchase").alias("verified_reviews"),
        rounded_mean("rating", 2, HALF_AWAY_FROM_ZERO).cast(MONEY).alias("avg_rating"),
    )


def customer_preview(
    customers: DataFrame, sales: DataFrame, legacy: bool = False
) -> DataFrame:
    """Return total and purchasing customer counts, and mean orders and spend per active customer."""
    customers, sales = (with_packed_ids(df, "customer_id") for df in (customers, sales))
    is_active = F.count_if(is_completed()) > 0
    spend = money_sum(F.when(is_completed(), F.col("total_amount")))
    per_customer = sales.groupBy("customer_id").agg(
        F.count("*").alias("sales"),
        F.when(is_active, F.count_if(is_completed())).alias("orders"),
        F.when(is_active, spend).alias("spend"),
    )
    weight = F.col("sales") if legacy else F.lit(1)
    return customers.join(per_customer, "customer_id", "left").agg(
        F.count("*").alias("total_customers"),
        F.count("sales").alias("purchasing_customers"),
        _weighted_mean("orders", weight, 1).alias("avg_orders_per_customer"),
        _weighted_mean("spend", weight, 2).alias("avg_customer_value"),
    )


def analytics_preview(shop: Shop, legacy: bool = False) -> DataFrame:
    """Combine the customer and review previews into a single row."""
    return combine_summaries(
        customer_preview(shop.customers, shop.sales, legacy),
        review_preview(shop.reviews),
    )


def category_preview(
    products: DataFrame, sales: DataFrame, top: int = 5, legacy: bool = False
) -> DataFrame:
    """Return the top categories by distinct sales (any status), with product count and mean price."""
    products = with_packed_ids(products, "product_id")
    sales = with_packed_ids(sales, "product_id", "sale_id")
    # Duplicates of a sale share a product id, so distinct counts are additive across products.
    per_product = sales.groupBy("product_id").agg(
        F.count_distinct("sale_id").alias("sales"), F.count("*").alias("sale_rows")
    )
    weight = F.coalesce("sale_rows", F.lit(1)) if legacy else F.lit(1)
    categories = (
        products.join(per_product, "product_id", "left")
        .groupBy("category")
        .agg(
            F.sum(weight).alias("product_count"),
            _weighted_mean("price", weight, 2).cast(MONEY).alias("avg_price"),
            sum_or_zero("sales").alias("total_sales"),
        )
    )
    return _top_categories(categories, "total_sales", top)


def top_categories(
    products: DataFrame,
    sales: DataFrame,
    reviews: DataFrame,
    top: int = 5,
    legacy: bool = False,
) -> DataFrame:
    """Return the top categories by completed revenue, with the mean rating of their products."""
    sale_weight = legacy_inflation_factors()[0] if legacy else F.lit(1)
    review_weight = F.col("total_sales_count") if legacy else F.lit(1)
    revenue = F.sum(F.col("total_revenue") * sale_weight)
    categories = (
        product_totals(products, sales, reviews)
        .groupBy("category")
        .agg(
            F.sum(F.col("total_sales_count") * sale_weight).alias("total_sales"),
            revenue.cast("decimal(32,2)" if legacy else MONEY_SUM).alias("revenue"),
            safe_divide(
                F.sum(F.col("rating_sum") * review_weight),
                F.sum(F.col("rating_count") * review_weight),
            ).alias("avg_rating"),
        )
        .filter(F.col("total_sales") > 0)
    )
    return _top_categories(categories, "revenue", top)


def _weighted_mean(column: str, weight: Column, scale: int) -> Column:
    effective_weight = F.when(F.col(column).isNotNull(), weight)
    return rounded_ratio(
        F.sum(F.col(column) * weight),
        F.sum(effective_weight),
        scale,
        HALF_AWAY_FROM_ZERO,
    )


def _top_categories(categories: DataFrame, measure: str, top: int) -> DataFrame:
    order_by = [F.desc(measure), F.asc_nulls_last("category")]
    return top_n_per_group(categories, order_by, top, "category_rank")
