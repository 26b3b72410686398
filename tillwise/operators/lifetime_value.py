"""Customer lifetime value (CLV): historical revenue plus the run rate over the expected lifetime.

No discount rate or margin is applied. Amounts are computed exactly and rounded once.
"""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import (
    money_sum,
    zero_if_null,
    percent,
    percent_of_total,
    rounded_mean,
    rounded_ratio,
)
from tillwise.functions.bands import value_tier
from tillwise.operators.features import (
    DAYS_PER_MONTH,
    active_customers,
    customer_order_totals,
)
from tillwise.operators.ranking import with_running_totals
from tillwise.schemas import MONEY_SUM
from tillwise.scratch import materialize

MIN_MONTHLY_ORDERS = Fraction(1, 10)
HIGH_CHURN_PROBABILITY = 0.7


def remaining_months_by_recency() -> Column:
    """Estimate the remaining customer lifetime in months from the days since the last order."""
    recency_days = F.col("days_since_last_order")
    return F.when(recency_days < 90, 24).when(recency_days < 180, 12).otherwise(6)


def remaining_months_by_churn_risk() -> Column:
    """Estimate the remaining customer lifetime in months from churn probability and recency.

    Only customers with a high churn probability are assigned the shortest lifetime.
    """
    return (
        F.when(F.col("churn_probability") > HIGH_CHURN_PROBABILITY, 6)
        .when(F.col("days_since_last_order") < 90, 24)
        .otherwise(12)
    )


def with_lifetime_value(
    customer_metrics: DataFrame, remaining_months: Column | None = None
) -> DataFrame:
    """Add historical, predicted and total CLV and the value tier to active customers."""
    min_rate = MIN_MONTHLY_ORDERS
    above_min_rate = F.col("purchase_frequency") > float(min_rate)
    # Express the monthly order rate as a ratio of integers to keep the prediction exact.
    numerator = F.when(
        above_min_rate, F.col("total_orders") * DAYS_PER_MONTH
    ).otherwise(min_rate.numerator)
    denominator = F.when(above_min_rate, F.col("customer_lifetime_days")).otherwise(
        min_rate.denominator
    )
    lifetime_numerator = (numerator * F.col("predicted_lifetime_months")).cast(
        "decimal(15,0)"
    )
    predicted_clv = rounded_ratio(
        F.col("total_revenue") * lifetime_numerator,
        F.col("priced_orders") * denominator,
    )
    return (
        customer_metrics.withColumns(
            {
                "historical_clv": F.col("total_revenue"),
                "predicted_monthly_orders": F.greatest(
                    "purchase_frequency", F.lit(float(min_rate))
                ),
                "predicted_lifetime_months": (
                    remaining_months_by_recency()
                    if remaining_months is None
                    else remaining_months
                ),
            }
        )
        .withColumn("predicted_clv", zero_if_null(predicted_clv))
        .withColumn(
            "total_clv",
            (F.col("historical_clv") + F.col("predicted_clv")).cast(MONEY_SUM),
        )
        .withColumn("clv_tier", value_tier(F.col("total_clv")))
    )


def summarize_tiers(customer_clv: DataFrame) -> DataFrame:
    """Aggregate customer counts and CLV per tier, sorted by average total CLV descending."""
    return (
        customer_clv.groupBy("clv_tier")
        .agg(
            F.count("*").alias("customer_count"),
            rounded_mean("total_clv").alias("avg_total_clv"),
            money_sum("total_clv").alias("tier_value"),
            rounded_mean("historical_clv").alias("avg_historical_clv"),
            rounded_mean("predicted_clv").alias("avg_predicted_clv"),
        )
        .withColumn("value_pct", percent_of_total("tier_value"))
        .orderBy(F.desc("avg_total_clv"))
    )


def backtest(
    customers: DataFrame, sales: DataFrame, cutoff_date: date, horizon_months: int = 12
) -> DataFrame:
    """Compare forecast and actual revenue over the horizon, per CLV tier as of `cutoff_date`."""
    order_date = F.col("order_date")
    clv_at_cutoff = with_lifetime_value(
        active_customers(customers, sales.filter(order_date < cutoff_date), cutoff_date)
    )
    holdout_sales = sales.filter(
        (order_date >= cutoff_date)
        & (order_date < F.add_months(F.lit(cutoff_date), horizon_months))
    )
    actuals = customer_order_totals(holdout_sales).select(
        "customer_id", F.col("total_revenue").alias("actual")
    )
    forecast_months = F.least("predicted_lifetime_months", F.lit(horizon_months))
    forecast = (
        F.col("avg_order_value") * F.col("predicted_monthly_orders") * forecast_months
    )
    return (
        clv_at_cutoff.join(actuals, "customer_id", "left")
        .groupBy("clv_tier")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum(forecast).alias("forecast_revenue"),
            money_sum("actual").alias("actual_revenue"),
            F.avg(F.abs(forecast - zero_if_null("actual"))).alias("mean_abs_error"),
        )
    )


def value_concentration(customer_metrics: DataFrame) -> DataFrame:
    """Rank active customers by revenue and add cumulative customer and revenue percentages."""
    ranked = with_running_totals(
        materialize(customer_metrics.select("customer_id", "total_revenue")),
        [F.desc("total_revenue"), "customer_id"],
        {"revenue_rank": F.lit(1), "cumulative_revenue": F.col("total_revenue")},
    )
    return ranked.select(
        "customer_id",
        "total_revenue",
        "revenue_rank",
        F.col("cumulative_revenue").cast(MONEY_SUM),
        percent("revenue_rank", "revenue_rank_overall").alias("customer_pct"),
        percent("cumulative_revenue", "cumulative_revenue_overall").alias(
            "revenue_pct"
        ),
    )
