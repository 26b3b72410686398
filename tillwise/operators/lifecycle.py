"""Customer lifecycle metrics: activation, repeat purchases, cohorts and month-start snapshots.

Sales are aggregated to one row per customer and day or month before any window function, so window
partition size is bounded by the date range, even for high-volume customers.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import money_sum, percent, sum_or_zero
from tillwise.operators.features import (
    completed,
    customer_order_totals,
    order_aggregates,
    recency,
    with_order_frequency,
)
from tillwise.operators.trends import month_index
from tillwise.schemas import MONEY_SUM

INACTIVITY_THRESHOLDS_DAYS = (30, 60, 90, 180, 270, 365)


def activation_by_month(
    customers: DataFrame, sales: DataFrame, within_days: Sequence[int] = (30, 90)
) -> DataFrame:
    """Count activated customers per registration month, overall and within each of `within_days`.

    Null registration dates form their own group. A first purchase dated before registration counts
    as an immediate activation.
    """
    days_to_activate = F.datediff("first_order_date", "registration_date")
    return (
        customers.join(customer_order_totals(sales), "customer_id", "left")
        .groupBy(F.trunc("registration_date", "month").alias("registration_month"))
        .agg(
            F.count("*").alias("registered"),
            F.count("total_orders").alias("activated"),
            *(
                F.count_if(days_to_activate <= days).alias(f"within_{days}_days")
                for days in within_days
            ),
        )
        .withColumn("activation_pct", percent("activated", "registered"))
    )


def return_after_silence(
    customers: DataFrame,
    sales: DataFrame,
    as_of: date,
    thresholds_days: Sequence[int] = INACTIVITY_THRESHOLDS_DAYS,
) -> DataFrame:
    """Compute the reactivation rate for inactivity gaps longer than each threshold.

    This shows how often a churn threshold would misclassify a customer as churned. A gap runs from
    one purchase date to the next, or to `as_of` if there is no later purchase.
    """
    next_order_date = F.lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    gap_days = F.datediff(F.coalesce("next_order", F.lit(as_of)), "order_date").alias(
        "length"
    )
    gap_counts = (
        completed(sales, "customer_id", "order_date")
        .filter(F.col("order_date") < as_of)
        .distinct()
        .join(customers, "customer_id", "left_semi")
        .withColumn("next_order", next_order_date)
        .groupBy(gap_days)
        .agg(F.count("*").alias("silences"), F.count("next_order").alias("returned"))
    )
    exceeds_threshold = F.col("length") > F.col("silent_days")
    return (
        gap_counts.withColumn("silent_days", F.explode(F.lit(list(thresholds_days))))
        .groupBy("silent_days")
        .agg(
            *(
                sum_or_zero(F.when(exceeds_threshold, F.col(c))).alias(c)
                for c in ("silences", "returned")
            )
        )
        .withColumn("return_pct", percent("returned", "silences"))
    )


def cohort_retention(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    customer_months = (
        completed(sales, "customer_id", "order_date", "total_amount")
        .filter(F.col("order_date").isNotNull())
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
        .join(customers, "customer_id", "left_semi")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = month_index("month") - month_index("cohort_month")
    # Every cohort member buys in the first month, so the maximum buyer count is the cohort size.
    cohort_size = F.max("buying_customers").over(Window.partitionBy("cohort_month"))
    return (
        customer_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("buying_customers"),
            money_sum("revenue").alias("revenue"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "buying_customers",
            percent("buying_customers", cohort_size).alias("retention_pct"),
            "revenue",
        )
    )


def monthly_snapshots(
    customers: DataFrame, sales: DataFrame, as_of: date, months: int = 24
) -> DataFrame:
    """Compute point-in-time metrics per buyer at the last `months` month starts up to `as_of`.

    Each sale is aggregated once, into the first snapshot that includes it. Running totals carry it
    forward, which avoids joining sales to every snapshot date.
    """
    last_snapshot = F.lit(as_of.replace(day=1))
    valid_from = F.greatest(
        F.date_add(F.last_day("order_date"), 1), F.add_months(last_snapshot, 1 - months)
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    running_totals = (
        completed(sales, "customer_id", "order_date", "total_amount")
        .filter(F.col("order_date") < last_snapshot)
        .groupBy("customer_id", valid_from.alias("valid_from"))
        .agg(*order_aggregates())
        .join(customers, "customer_id", "left_semi")
        .withColumns(
            {
                "total_orders": F.sum("total_orders").over(customer_window),
                "total_revenue": F.sum("total_revenue")
                .over(customer_window)
                .cast(MONEY_SUM),
                "first_order_date": F.min("first_order_date").over(customer_window),
                "valid_to": F.coalesce(
                    F.add_months(F.lead("valid_from").over(customer_window), -1),
                    last_snapshot,
                ),
            }
        )
    )
    snapshot_dates = F.sequence("valid_from", "valid_to", F.expr("INTERVAL 1 MONTH"))
    return (
        with_order_frequency(running_totals)
        .withColumn("snapshot_date", F.explode(snapshot_dates))
        .select(
            "snapshot_date",
            "customer_id",
            "total_orders",
            "total_revenue",
            recency("last_order_date", F.col("snapshot_date")).alias(
                "days_since_last_order"
            ),
            "purchase_frequency",
        )
    )
