"""Business bands and segments. Rules are evaluated in order and the first match applies."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive lower bound of each band, in descending order.
VALUE_TIERS = {"Platinum": 5000, "Gold": 2000, "Silver": 1000, "Bronze": 500}
RISK_BANDS = {"Critical": 0.8, "High": 0.6, "Medium": 0.4, "Low": 0.2}
PERFORMANCE_BANDS = {
    "Top Performer": 100_000,
    "High Performer": 50_000,
    "Medium Performer": 10_000,
}
RATING_BANDS = {"Excellent": 4.5, "Good": 4.0, "Average": 3.5, "Below Average": 3.0}
MARKET_BANDS = {
    "Top Market": 1_000_000,
    "Major Market": 500_000,
    "Growth Market": 100_000,
}


def first_match(rules: Mapping[str, Column], default: Column | str) -> Column:
    """Return the label of the first matching rule, or `default` if none match."""
    labels = [F.when(condition, label) for label, condition in rules.items()]
    return F.coalesce(*labels, F.lit(default))


def assign_band(
    value: Column, bounds: Mapping[str, float], default: Column | str
) -> Column:
    """Return the label of the first band whose lower bound `value` meets, or `default`."""
    return first_match(
        {label: value >= bound for label, bound in bounds.items()}, default
    )


def value_tier(lifetime_value: Column) -> Column:
    """Assign a customer value tier based on lifetime value."""
    return assign_band(lifetime_value, VALUE_TIERS, "Basic")


def risk_band(churn_probability: Column) -> Column:
    """Assign a customer risk band based on churn probability."""
    return assign_band(churn_probability, RISK_BANDS, "Very Low")


def performance_band(revenue: Column) -> Column:
    """Assign a product performance band based on revenue."""
    return assign_band(
        revenue,
        PERFORMANCE_BANDS,
        first_match({"Low Performer": revenue > 0}, "No Sales"),
    )


def rating_band(mean_rating: Column) -> Column:
    """Assign a product rating band based on mean rating, where 0 means no ratings."""
    return assign_band(
        mean_rating, RATING_BANDS, first_match({"Poor": mean_rating > 0}, "No Ratings")
    )


def market_band(revenue: Column) -> Column:
    """Assign a market band based on a country's revenue."""
    return assign_band(revenue, MARKET_BANDS, "Emerging Market")


def action_priority(
    risk_percent: Column, lifetime_value: Column, legacy: bool = False
) -> Column:
    """Return the highest-priority retention action that a customer qualifies for.

    If `legacy` is true, return the lowest-priority match instead, as older extracts did.
    """
    rules = {
        "Immediate Action": (risk_percent >= 70) & (lifetime_value >= 1000),
        "Proactive Outreach": (risk_percent >= 50) & (lifetime_value >= 500),
        "Monitor Closely": risk_percent >= 30,
    }
    return first_match(
        dict(reversed(rules.items())) if legacy else rules, "Standard Tracking"
    )


def rfm_segment(recency: Column, frequency: Column, monetary: Column) -> Column:
    """Assign an RFM segment based on recency, frequency and monetary scores from 1 to 5."""
    rules = {
        "Unclassified": (recency + frequency + monetary).isNull(),
        "VIP Champions": (recency >= 4) & (frequency >= 4) & (monetary >= 4),
        "Loyal Customers": (frequency >= 4) & (monetary >= 3),
        "Big Spenders": monetary >= 4,
        "At Risk": (monetary >= 3) & (recency <= 2),
        "New Customers": (recency >= 4) & (frequency <= 2),
        "Promising": (recency >= 3) & (frequency >= 3),
    }
    return first_match(rules, "Standard Customers")


def cluster_name(revenue: Column, orders: Column, recency: Column) -> Column:
    """Label a behavioural cluster based on its mean revenue, order count and recency."""
    rules = {
        "Premium Customers": revenue >= 3000,
        "Loyal Regulars": (revenue >= 1500) & (orders >= 5),
        "Recent Shoppers": recency <= 60,
        "Frequent Buyers": orders >= 3,
    }
    return first_match(rules, "Occasional Customers")
