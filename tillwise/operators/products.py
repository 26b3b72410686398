"""Per-product sales and review metrics.

Each fact table is aggregated to one row per product before joining. This avoids skew from
best-selling products and join fan-out between sales and reviews.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import (
    mean,
    money_sum,
    zero_if_null,
    percent,
    safe_divide,
    sum_or_zero,
)
from tillwise.functions.bands import rating_band
from tillwise.functions.ids import pack_id
from tillwise.operators.features import completed
from tillwise.operators.joins import join_dimensions
from tillwise.operators.ranking import top_n_per_group
from tillwise.operators.repairs import clamp_ratings, drop_null_foreign_keys


def product_totals(
    products: DataFrame, sales: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return every product with its completed sales and review totals, filling nulls with 0."""
    sales_totals = (
        completed(sales, "product_id", "customer_id", "quantity", "total_amount")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("total_sales_count"),
            money_sum("total_amount").alias("total_revenue"),
            F.sum("quantity").alias("units_sold"),
            mean("total_amount").alias("avg_sale_amount"),
            F.count_distinct(pack_id("customer_id")).alias("unique_customers"),
        )
    )
    review_totals = reviews.groupBy("product_id").agg(
        F.count("*").alias("review_count"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_count"),
    )
    return (
        products.join(sales_totals, "product_id", "left")
        .join(review_totals, "product_id", "left")
        .withColumns(
            {
                name: zero_if_null(name)
                for name in sales_totals.columns[1:] + review_totals.columns[1:]
            }
        )
    )


def legacy_inflation_factors() -> tuple[Column, Column]:
    """Return the factors by which legacy extracts overstated a product's sales and reviews.

    Those extracts joined each of a product's sales to each of its reviews. Multiplying the totals
    by these factors reproduces their figures without the join fan-out.
    """
    return F.greatest("review_count", F.lit(1)), F.greatest(
        "total_sales_count", F.lit(1)
    )


def reconcile_legacy_totals(
    products: DataFrame, sales: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return each product's correct totals alongside the inflated totals from legacy extracts."""
    sales_factor, review_factor = legacy_inflation_factors()
    return product_totals(products, sales, reviews).select(
        "product_id",
        "total_sales_count",
        "total_revenue",
        "units_sold",
        "review_count",
        (F.col("total_sales_count") * sales_factor).alias("legacy_sales_count"),
        (F.col("total_revenue") * sales_factor)
        .cast("decimal(32,2)")
        .alias("legacy_revenue"),
        (F.col("units_sold") * sales_factor).alias("legacy_units_sold"),
        (F.col("review_count") * review_factor).alias("legacy_review_count"),
    )


def cleaned_ratings(reviews: DataFrame) -> DataFrame:
    """Compute review counts, average rating and rating band per product ID.

    Clamps ratings and drops rows with null foreign keys first. Supports streaming.
    """
    return (
        drop_null_foreign_keys(clamp_ratings(reviews))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("review_count"),
            F.count_if("verified_purchase").alias("verified_reviews"),
            zero_if_null(F.avg("rating")).alias("avg_rating"),
        )
        .withColumn("rating_category", rating_band(F.col("avg_rating")))
    )


def verified_review_audit(reviews: DataFrame, sales: DataFrame) -> DataFrame:
    """Count reviews per product ID whose author completed a purchase on or before the review date."""
    join_keys = ["product_id", "customer_id"]
    purchases = completed(sales, *join_keys, "order_date")
    first_purchases = purchases.groupBy(*join_keys).agg(
        F.min("order_date").alias("bought")
    )
    # Pre-aggregate to one row per product, customer and day so duplicate reviews cannot skew the join.
    daily_reviews = (
        reviews.filter(F.col("product_id").isNotNull())
        .groupBy(*join_keys, "review_date")
        .agg(
            F.count("*").alias("reviews"),
            F.count_if("verified_purchase").alias("verified"),
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("rating_count"),
        )
    )

    def sum_if_purchased(col_name: str) -> Column:
        return sum_or_zero(
            F.when(F.col("bought") <= F.col("review_date"), F.col(col_name))
        )

    return (
        daily_reviews.join(first_purchases, join_keys, "left")
        .groupBy("product_id")
        .agg(
            F.sum("reviews").alias("review_count"),
            F.sum("verified").alias("verified_reviews"),
            sum_if_purchased("reviews").alias("backed_reviews"),
            (F.sum("verified") - sum_if_purchased("verified")).alias(
                "verified_unbacked"
            ),
            safe_divide(F.sum("rating_sum"), F.sum("rating_count")).alias("avg_rating"),
            safe_divide(
                sum_if_purchased("rating_sum"), sum_if_purchased("rating_count")
            ).alias("backed_avg_rating"),
        )
    )


def segment_top_products(
    customer_segments: DataFrame, sales: DataFrame, products: DataFrame, top: int = 10
) -> DataFrame:
    """Return the `top` products in each RFM segment, ranked by distinct buyer count."""
    orders = completed(sales, "customer_id", "product_id", "total_amount")
    segment_product_totals = (
        join_dimensions(
            orders,
            {"customer_id": customer_segments.select("customer_id", "rfm_segment")},
        )
        .groupBy("rfm_segment", "product_id")
        .agg(
            F.count_distinct("customer_id").alias("buyers"),
            money_sum("total_amount").alias("revenue"),
        )
        .join(products.select("product_id", "category"), "product_id")
    )
    sort_order = [F.desc("buyers"), F.desc("revenue"), "product_id"]
    top_products = top_n_per_group(
        segment_product_totals, sort_order, top, "product_rank", ["rfm_segment"]
    )
    # Safe to broadcast: one row for each of the seven segments.
    segment_sizes = F.broadcast(customer_segments.groupBy("rfm_segment").count())
    return top_products.join(segment_sizes, "rfm_segment").select(
        "rfm_segment",
        "product_rank",
        "product_id",
        "category",
        "buyers",
        "revenue",
        percent("buyers", "count").alias("buyer_pct"),
    )
