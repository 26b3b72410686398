"""Summarize the key customer analysis metrics as a single row of nested structs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import money_sum, rounded_ratio
from tillwise.operators.combining import combine_summaries
from tillwise.schemas import MONEY_SUM


def customer_base(customers: DataFrame, active_customers: DataFrame) -> DataFrame:
    """Compute the total and active customer counts and the activation rate."""
    counts = combine_summaries(
        customers.agg(F.count("*").alias("total_customers")),
        active_customers.agg(F.count("*").alias("active_customers")),
    )
    rate = rounded_ratio(F.col("active_customers") * 100, "total_customers", 1)
    section = F.struct(
        "*", F.concat(rate.cast("string"), F.lit("%")).alias("activation_rate")
    )
    return counts.select(section.alias("customer_base"))


def revenue_outlook(customer_clv: DataFrame) -> DataFrame:
    """Sum historical and predicted revenue. The struct is null if there are no active customers."""
    historical = money_sum("historical_clv")
    predicted = money_sum("predicted_clv")
    section = F.struct(
        historical.alias("historical_revenue"),
        predicted.alias("predicted_revenue"),
        (historical + predicted).cast(MONEY_SUM).alias("total_opportunity"),
    )
    return customer_clv.agg(F.when(F.count("*") > 0, section).alias("revenue"))


def retention_opportunity(customer_risk: DataFrame) -> DataFrame:
    """Count at-risk high-value customers and sum their revenue. The struct is null if there are none."""
    section = F.struct(
        F.count("*").alias("at_risk_customers"),
        money_sum("total_revenue").alias("retention_value"),
    )
    return customer_risk.filter("high_risk").agg(
        F.when(F.count("*") > 0, section).alias("retention_opportunity")
    )


def top_segment(customer_segments: DataFrame) -> DataFrame:
    """Return the highest-revenue RFM segment, breaking ties by name, or null if there are none."""
    segment_totals = customer_segments.groupBy(F.col("rfm_segment").alias("name")).agg(
        money_sum("total_revenue").alias("revenue"), F.count("*").alias("customers")
    )
    top_by_revenue = F.min_by(
        F.struct(*segment_totals.columns), F.struct(-F.col("revenue"), "name")
    )
    return segment_totals.agg(top_by_revenue.alias("top_segment"))


def build_insights_document(
    customers: DataFrame, customer_metrics: DataFrame
) -> DataFrame:
    """Combine the four insight sections into a single row.

    `customer_metrics` holds active customers with their segment, lifetime value and risk flag.
    """
    return combine_summaries(
        customer_base(customers, customer_metrics),
        revenue_outlook(customer_metrics),
        retention_opportunity(customer_metrics),
        top_segment(customer_metrics),
    )


def flatten_document(document: DataFrame) -> DataFrame:
    """Flatten the document's structs into top-level columns. A null section yields null columns."""
    return document.select(
        "customer_base.*",
        "revenue.*",
        "retention_opportunity.*",
        *(
            F.col("top_segment")[name].alias(f"top_segment_{name}")
            for name in document.schema["top_segment"].dataType.names
        ),
    )
