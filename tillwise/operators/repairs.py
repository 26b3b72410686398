"""Data repairs. Each repair is idempotent and preserves the input schema."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import rules
from tillwise.operators.combining import union_by_name
from tillwise.operators.joins import can_broadcast, join_dimensions, hash_bucket
from tillwise.schemas import PRIMARY_KEYS, Shop
from tillwise.scratch import materialize

FOREIGN_KEY_COLUMNS = ["customer_id", "product_id"]
REPAIRED_COLUMNS = {
    "sales": ("order_date", "total_amount"),
    "customers": ("registration_date",),
    "reviews": ("rating",),
}


def fix_prelaunch_sales(
    sales: DataFrame, products: DataFrame, days: int = 15
) -> DataFrame:
    """Set the order date of pre-launch sales to `days` after the product's launch date.

    If the products table is too large to broadcast, the latest launch date per hash bucket is
    broadcast as a pre-filter. Only sales before that date are shuffled for the product join.
    """
    launch_dates = products.select("product_id", "launch_date")
    corrected_date = F.when(rules.before_launch(), F.date_add("launch_date", days))

    def fix_order_dates(df: DataFrame) -> DataFrame:
        return (
            join_dimensions(df, {"product_id": launch_dates}, "left")
            .withColumn("order_date", F.coalesce(corrected_date, "order_date"))
            .select(*sales.columns)
        )

    if sales.isStreaming or can_broadcast(launch_dates):
        return fix_order_dates(sales)
    bucket = hash_bucket(F.xxhash64(F.col("product_id").cast("string")))
    latest_launches = launch_dates.groupBy(bucket.alias("_slot")).agg(
        F.max("launch_date").alias("_latest")
    )
    joined = sales.join(
        F.broadcast(materialize(latest_launches)), bucket == F.col("_slot"), "left"
    )
    is_candidate = (F.col("order_date") < F.col("_latest")).eqNullSafe(True)
    candidates = materialize(joined.filter(is_candidate).select(*sales.columns))
    return union_by_name(
        joined.filter(~is_candidate).select(*sales.columns), fix_order_dates(candidates)
    )


def first_sale_dates(sales: DataFrame) -> DataFrame:
    """Return the earliest `order_date` per customer id, across sales of any status."""
    return sales.groupBy("customer_id").agg(F.min("order_date").alias("order_date"))


def fix_registration_dates(
    customers: DataFrame, sales: DataFrame, days: int = 10
) -> DataFrame:
    """Backdate registrations that follow the customer's first sale to `days` before that sale."""
    corrected_date = F.when(rules.before_registration(), F.date_sub("order_date", days))
    return (
        customers.join(first_sale_dates(sales), "customer_id", "left")
        .withColumn(
            "registration_date", F.coalesce(corrected_date, "registration_date")
        )
        .select(*customers.columns)
    )


def fix_revenue_totals(
    sales: DataFrame, tolerance: Decimal = rules.TOTAL_TOLERANCE
) -> DataFrame:
    """Recompute totals that are inconsistent with price, quantity, discount and shipping."""
    total = F.coalesce(rules.corrected_total(tolerance), "total_amount")
    return sales.withColumn("total_amount", total)


def fix_negative_totals(sales: DataFrame) -> DataFrame:
    """Replace negative totals with their absolute value."""
    return sales.withColumn("total_amount", F.abs("total_amount"))


def clamp_ratings(
    reviews: DataFrame, lowest: int = rules.MIN_RATING, highest: int = rules.MAX_RATING
) -> DataFrame:
    """Clamp ratings to the range [`lowest`, `highest`], preserving nulls."""
    rating = F.col("rating")
    clamped = (
        F.when(rating < lowest, lowest)
        .when(rating > highest, highest)
        .otherwise(rating)
    )
    return reviews.withColumn("rating", clamped)


def drop_null_foreign_keys(facts: DataFrame) -> DataFrame:
    """Drop sales or reviews with a null customer or product id. Rows with unmatched ids are kept."""
    return facts.dropna(subset=FOREIGN_KEY_COLUMNS)


def apply_quick_repairs(shop: Shop) -> Shop:
    """Apply the minimum repairs for analytics: negative totals, ratings and null foreign keys."""
    return shop._replace(
        sales=drop_null_foreign_keys(fix_negative_totals(shop.sales)),
        reviews=drop_null_foreign_keys(clamp_ratings(shop.reviews)),
    )


def build_change_log(before: Shop, after: Shop) -> DataFrame:
    """Return one row for each id deleted and each value changed by cleaning."""
    old_tables = before.tables()
    new_tables = after.tables()
    return union_by_name(
        *(
            _diff_table(
                old_tables[name], new_tables[name], PRIMARY_KEYS[name], columns
            ).select(F.lit(name).alias("table_name"), "*")
            for name, columns in REPAIRED_COLUMNS.items()
        )
    )


def _diff_table(
    before: DataFrame, after: DataFrame, key: str, columns: tuple[str, ...]
) -> DataFrame:
    """Diff two table versions by union and group-by, since a join would fan out on duplicate keys."""

    def select_version(df: DataFrame, prefix: str, is_retained: bool) -> DataFrame:
        prefixed_columns = (F.col(name).alias(f"{prefix}_{name}") for name in columns)
        return df.select(
            F.col(key).alias("row_id"),
            F.lit(is_retained).alias("kept"),
            *prefixed_columns,
        )

    versions = union_by_name(
        select_version(before, "old", False), select_version(after, "new", True)
    )
    paired = versions.groupBy("row_id").agg(
        *(F.max(name).alias(name) for name in versions.columns[1:])
    )

    def build_change_entry(
        is_changed: Column,
        kind: str,
        old: Column | None = None,
        new: Column | None = None,
    ) -> Column:
        return F.struct(
            is_changed.alias("happened"),
            F.lit(kind).alias("change_kind"),
            F.when(is_changed, old).cast("string").alias("old_value"),
            F.when(is_changed, new).cast("string").alias("new_value"),
        )

    entries = [build_change_entry(~F.col("kept"), "deleted")]
    for name in columns:
        old, new = F.col(f"old_{name}"), F.col(f"new_{name}")
        entries.append(
            build_change_entry(F.col("kept") & ~old.eqNullSafe(new), name, old, new)
        )
    return (
        paired.select("row_id", F.inline(F.array(*entries)))
        .filter("happened")
        .drop("happened")
    )
