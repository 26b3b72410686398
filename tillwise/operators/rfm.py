"""Recency, frequency and monetary (RFM) scoring and customer segmentation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import (
    money_sum,
    zero_if_null,
    percent_of_total,
    rounded_mean,
    rounded_mean_of_ratios,
)
from tillwise.functions.bands import rfm_segment
from tillwise.operators.features import active_customers, completed
from tillwise.operators.scoring import ScoreSpec, build_score_columns, with_group_scores
from tillwise.scratch import materialize

RFM_SCORE_SPECS = {
    "r_score": ScoreSpec("days_since_last_order", ascending=False),
    "f_score": ScoreSpec("total_orders"),
    "m_score": ScoreSpec("total_revenue"),
}
RFM_MEASURES = tuple(spec.measure for spec in RFM_SCORE_SPECS.values())


def with_segment(scored_df: DataFrame) -> DataFrame:
    """Add `rfm_segment`, derived from the three RFM score columns."""
    return scored_df.withColumn(
        "rfm_segment", rfm_segment(*map(F.col, RFM_SCORE_SPECS))
    )


def with_rfm(active_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the three RFM scores and `rfm_segment` to a materialized DataFrame of active customers."""
    if by:
        return with_segment(with_group_scores(active_df, RFM_SCORE_SPECS, by))
    return with_segment(
        active_df.withColumns(build_score_columns(active_df, RFM_SCORE_SPECS))
    )


def rfm_customers(
    customers: DataFrame, sales: DataFrame, as_of: date, by: Sequence[str] = ()
) -> DataFrame:
    """Return active customers with RFM measures, scores and segment, optionally scored per group."""
    active_df = active_customers(customers, sales, as_of)
    measures_df = active_df.select("customer_id", *by, *RFM_MEASURES, "avg_order_value")
    return with_rfm(materialize(measures_df), by)


def rfm_summary(segmented_df: DataFrame) -> DataFrame:
    """Summarize each segment's size, revenue and mean metrics, weighting customers equally."""
    return (
        segmented_df.groupBy("rfm_segment")
        .agg(
            F.count("*").alias("customer_count"),
            rounded_mean("total_revenue").alias("avg_revenue"),
            money_sum("total_revenue").alias("total_segment_revenue"),
            rounded_mean("total_orders").alias("avg_orders"),
            rounded_mean("days_since_last_order").alias("avg_days_since_last"),
            rounded_mean_of_ratios("avg_order_value").alias("avg_order_value"),
        )
        .withColumns(
            {
                "customer_pct": percent_of_total("customer_count"),
                "revenue_pct": percent_of_total("total_segment_revenue"),
            }
        )
        .orderBy(F.desc("total_segment_revenue"), "rfm_segment")
    )


def segment_migration(
    customers: DataFrame, sales: DataFrame, from_date: date, to_date: date
) -> DataFrame:
    """Count customers for each segment transition between two snapshot dates.

    Each snapshot uses only the sales before its date and has its own quintiles. Both are aggregated
    in one pass over sales and scored in one pass over customers.
    """
    if from_date > to_date:
        raise ValueError(f"{from_date} is not before {to_date}")
    measures_df = materialize(
        completed(sales, "customer_id", "order_date", "total_amount")
        .filter(F.col("order_date") < to_date)
        .groupBy("customer_id")
        .agg(
            *_rfm_aggregates_before(from_date, "from"),
            *_rfm_aggregates_before(to_date, "to"),
        )
        .join(customers, "customer_id", "left_semi")
        .drop("customer_id")
    )
    score_specs = {
        f"{prefix}_{name}": spec._replace(measure=f"{prefix}_{spec.measure}")
        for prefix in ("from", "to")
        for name, spec in RFM_SCORE_SPECS.items()
    }

    def build_segment_column(prefix: str) -> Column:
        segment = rfm_segment(*(F.col(f"{prefix}_{name}") for name in RFM_SCORE_SPECS))
        is_inactive = F.col(f"{prefix}_total_orders").isNull()
        return (
            F.when(is_inactive, "Inactive")
            .otherwise(segment)
            .alias(f"{prefix}_segment")
        )

    revenue_change = F.col("to_total_revenue") - zero_if_null("from_total_revenue")
    return (
        measures_df.withColumns(build_score_columns(measures_df, score_specs))
        .groupBy(build_segment_column("from"), build_segment_column("to"))
        .agg(
            F.count("*").alias("customer_count"),
            money_sum(revenue_change).alias("revenue_change"),
        )
        .withColumn("from_pct", percent_of_total("customer_count", "from_segment"))
    )


def _rfm_aggregates_before(cutoff_date: date, prefix: str) -> list[Column]:
    """Build the RFM aggregates as of `cutoff_date`, all null for customers with no prior orders."""
    is_before_cutoff = F.col("order_date") < cutoff_date
    measures = {
        "days_since_last_order": F.datediff(
            F.lit(cutoff_date), F.max(F.when(is_before_cutoff, F.col("order_date")))
        ),
        "total_orders": F.count_if(is_before_cutoff),
        "total_revenue": money_sum(F.when(is_before_cutoff, F.col("total_amount"))),
    }
    is_active = measures["total_orders"] > 0
    return [
        F.when(is_active, value).alias(f"{prefix}_{name}")
        for name, value in measures.items()
    ]
