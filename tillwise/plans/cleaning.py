"""Data cleaning jobs.

Each job reads the table versions from before its own run. A restarted job therefore reports the
same counts, skips completed writes and never backs up partially cleaned data.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import rules
from tillwise.functions.arithmetic import (
    HALF_AWAY_FROM_ZERO,
    money_sum,
    rounded_ratio,
    sum_or_zero,
)
from tillwise.operators import quality, repairs, reports
from tillwise.operators.combining import combine_summaries
from tillwise.plans.runs import resumable
from tillwise.schemas import MONEY_SUM, Shop
from tillwise.scratch import materialize
from tillwise.session import run_concurrently
from tillwise.sources.warehouse import DIMENSION_TABLES, Warehouse

QUICK_REPORT_TABLE = "quick_cleaning_report"
FULL_REPORT_TABLE = "full_cleaning_report"


def back_up_tables(
    warehouse: Warehouse, table_names: Sequence[str], run_id: str
) -> dict[str, DataFrame]:
    """Overwrite `<name>_backup` with a full copy of each table as it was before run `run_id`.

    Loaded products and customers are first deduplicated to one row per id.
    """
    run_concurrently(
        warehouse.spark, (warehouse.table(name).settle for name in DIMENSION_TABLES)
    )

    def back_up(name: str) -> DataFrame:
        table = warehouse.table(name)
        # Include the version so that a table modified before a restart is backed up again.
        label = f"{run_id}.{table.version(before=run_id)}"
        return warehouse.table(f"{name}_backup").replace(
            table.read(before=run_id), label
        )

    return dict(
        zip(
            table_names,
            run_concurrently(
                warehouse.spark, (partial(back_up, name) for name in table_names)
            ),
        )
    )


def quick_cleaning(
    warehouse: Warehouse, within: str | None = None
) -> dict[str, DataFrame]:
    """Apply the quick repairs, then publish and return the previews and a report.

    The report's `ready` flag is computed from the stored result.
    """
    with resumable(warehouse, "quick_cleaning", within) as run_id:
        before = warehouse.shop(before=run_id)
        repaired = repairs.apply_quick_repairs(before)
        stored_tables = warehouse.publish(
            {"sales": repaired.sales, "reviews": repaired.reviews}, run_id
        )
        after = before._replace(**stored_tables)
        return warehouse.publish(
            {
                "analytics_preview": reports.analytics_preview(after),
                "category_preview": reports.category_preview(
                    after.products, after.sales
                ),
                QUICK_REPORT_TABLE: _build_quick_report(before, after),
            }
        )


def full_cleaning(warehouse: Warehouse, within: str | None = None) -> DataFrame:
    """Back up, repair dates and totals, and return a report that validates the stored result."""
    with resumable(warehouse, "full_cleaning", within) as run_id:
        before = warehouse.shop()._replace(
            **back_up_tables(warehouse, ["sales", "customers"], run_id)
        )
        after, first_sale_dates = _write_full_repairs(warehouse, before, run_id)
        return warehouse.table(FULL_REPORT_TABLE).replace(
            _build_full_report(before, after, first_sale_dates)
        )


def audited_cleaning(warehouse: Warehouse) -> DataFrame:
    """Back up, apply the quick and then the full repairs, and return the stored change log.

    Order matters: if the quick repairs ran last, making a total positive could reintroduce a
    revenue mismatch.
    """
    with resumable(warehouse, "audited_cleaning") as run_id:
        before = warehouse.shop()._replace(
            **back_up_tables(warehouse, [*repairs.REPAIRED_COLUMNS], run_id)
        )
        repaired = repairs.apply_quick_repairs(before)
        repaired = repaired._replace(
            reviews=warehouse.table("reviews").replace(repaired.reviews, run_id)
        )
        after, _ = _write_full_repairs(warehouse, repaired, run_id)
        return warehouse.table("cleaning_change_log").replace(
            repairs.build_change_log(before, after)
        )


def _write_full_repairs(
    warehouse: Warehouse, shop: Shop, run_id: str
) -> tuple[Shop, DataFrame]:
    """Write the repaired sales and customers, and return the updated shop and first sale dates.

    Registration dates are repaired from the stored sales, so they reflect the repaired order dates.
    """
    redated_sales = repairs.fix_prelaunch_sales(shop.sales, shop.products)
    sales = warehouse.table("sales").replace(
        repairs.fix_revenue_totals(redated_sales), run_id
    )
    first_sale_dates = materialize(repairs.first_sale_dates(sales))
    repaired_customers = repairs.fix_registration_dates(
        shop.customers, first_sale_dates
    )
    customers = warehouse.table("customers").replace(repaired_customers, run_id)
    return shop._replace(sales=sales, customers=customers), first_sale_dates


def _build_quick_report(before: Shop, after: Shop) -> DataFrame:
    has_null_foreign_key = F.col("customer_id").isNull() | F.col("product_id").isNull()
    return combine_summaries(
        before.sales.agg(
            F.count_if(rules.negative_total()).alias("totals_flipped"),
            F.count_if(has_null_foreign_key).alias("sales_deleted"),
        ),
        before.reviews.agg(
            F.count_if(rules.invalid_rating()).alias("ratings_clamped"),
            F.count_if(has_null_foreign_key).alias("reviews_deleted"),
        ),
        after.sales.agg(
            F.count("*").alias("sales_kept"),
            money_sum(F.when(rules.is_completed(), F.col("total_amount"))).alias(
                "revenue"
            ),
            F.count_if(has_null_foreign_key | rules.negative_total()).alias(
                "bad_sales"
            ),
        ),
        reports.review_preview(after.reviews),
        quality.count_violations(after, ("invalid_rating",)),
    ).select(
        "totals_flipped",
        "ratings_clamped",
        "sales_deleted",
        "reviews_deleted",
        "sales_kept",
        F.col("total_reviews").alias("reviews_kept"),
        F.col("revenue").alias("completed_revenue"),
        "avg_rating",
        (F.col("bad_sales") + F.col("invalid_rating") == 0).alias("ready"),
    )


def _build_full_report(
    before: Shop, after: Shop, first_sale_dates: DataFrame
) -> DataFrame:
    """Build the full cleaning report.

    Scans the original sales once for the change counts and the repaired sales once for the rest.
    """
    revenue = F.when(rules.is_completed(), F.col("total_amount"))
    product_stats = after.sales.groupBy("product_id").agg(
        F.count("*").alias("sales"),
        F.sum(revenue).alias("revenue"),
        F.count(revenue).alias("orders"),
        F.min("order_date").alias("order_date"),
        F.bool_or(rules.revenue_mismatch()).alias("mismatched"),
    )
    original_registrations = before.customers.select(
        "customer_id", F.col("registration_date").alias("earlier")
    )
    customers = after.customers.join(original_registrations, "customer_id", "left")
    return combine_summaries(
        quality.count_violations(before, ("sale_before_launch", "correctable_total")),
        product_stats.join(after.products, "product_id", "left").agg(
            *(sum_or_zero(name).alias(name) for name in ("sales", "orders")),
            F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
            F.count_if(F.col("mismatched") | rules.before_launch()).alias(
                "bad_products"
            ),
        ),
        customers.join(first_sale_dates, "customer_id", "left").agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("registration_date") != F.col("earlier")).alias(
                "customers_redated"
            ),
            F.count_if(rules.before_registration()).alias("bad_customers"),
        ),
        after.products.agg(F.count("*").alias("products")),
        after.reviews.agg(F.count("*").alias("reviews")),
    ).select(
        F.col("sale_before_launch").alias("sales_redated"),
        "customers_redated",
        F.col("correctable_total").alias("totals_fixed"),
        (F.col("bad_products") + F.col("bad_customers") == 0).alias("passed"),
        sum(map(F.col, Shop._fields)).alias("total_records"),
        "total_revenue",
        rounded_ratio("total_revenue", "orders", 2, HALF_AWAY_FROM_ZERO).alias(
            "avg_order_value"
        ),
    )
