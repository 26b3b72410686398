"""Customer analytics job: features, RFM, clustering, churn and lifetime value."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.draws import stable_id
from tillwise.models import churn, clusters
from tillwise.models.forest import Forest
from tillwise.models.inputs import CHURN_FEATURES, build_active_features
from tillwise.operators import insights, lifetime_value, rfm
from tillwise.operators.scoring import build_score_columns
from tillwise.schemas import CUSTOMER_SEGMENTS_SCHEMA, MONEY, Shop
from tillwise.scratch import materialize
from tillwise.session import run_concurrently
from tillwise.sources import documents
from tillwise.sources.warehouse import SEGMENTS_TABLE, Warehouse

INSIGHTS_FILE = "customer_insights.json"
# Business assumption for the cost of acquiring one customer.
ACQUISITION_COST = Decimal(50)
ANALYSIS_COLUMNS = (
    *CHURN_FEATURES,
    "priced_orders",
    "customer_lifetime_days",
    "last_order_date",
)


@dataclass(frozen=True)
class Analysis:
    """Active customers with their features, scores and predictions, plus the churn model."""

    customers: DataFrame
    churn_model: Forest | None

    def clustered(self) -> DataFrame:
        """Return the customers assigned to a cluster: all of them, or none if there is no model."""
        return self.customers.filter(F.col("cluster_id").isNotNull())

    def segments(self, legacy: bool = False) -> DataFrame:
        """Build the rows of the `customer_segments` table.

        With `legacy`, lifetime value is total revenue and churn probability 0, as in older tables.
        """
        clustered = self.clustered()
        # One row per cluster, so small enough to broadcast.
        segment_names = clusters.cluster_profiles(clustered).select(
            "cluster_id", "segment_name"
        )
        output_columns = {
            "segment_id": stable_id(F.col("customer_id"), "segment"),
            "segment_score": F.col("cluster_id") + 1,
            "lifetime_value": F.col("total_revenue" if legacy else "total_clv"),
            "acquisition_cost": F.lit(ACQUISITION_COST).cast(MONEY),
            "churn_probability": F.lit(0.0) if legacy else F.col("churn_probability"),
            "last_purchase_date": F.col("last_order_date"),
        }
        joined_df = clustered.join(F.broadcast(segment_names), "cluster_id")
        return joined_df.withColumns(output_columns).select(
            *CUSTOMER_SEGMENTS_SCHEMA.names
        )

    def reports(self) -> dict[str, DataFrame]:
        """Build the summary reports for segments, clusters, value tiers and the churn model."""
        spark = self.customers.sparkSession
        importance = churn.feature_importance(spark, self.churn_model)
        return {
            "rfm_summary": rfm.rfm_summary(self.customers),
            "cluster_profiles": clusters.cluster_profiles(self.clustered()),
            "clv_tier_summary": lifetime_value.summarize_tiers(self.customers),
            "churn_accuracy": churn.evaluate_on_test_set(self.customers),
            "churn_top_features": importance.filter(F.col("importance_rank") <= 3),
        }


def analyse(
    shop: Shop, as_of: date, min_lifetime_days: int = 1, cluster: bool = True
) -> Analysis:
    """Compute the features once, then fit the RFM scales and both models concurrently.

    Each later step adds columns to the same rows, so the results do not need to be joined.
    """
    features = build_active_features(shop, as_of, ANALYSIS_COLUMNS, min_lifetime_days)
    count = features.count()

    def score_churn_and_clv() -> tuple[DataFrame, Forest | None]:
        model, scored = churn.fit_and_score(churn.with_churn_label(features), count)
        return (
            churn.with_churn_aware_value(
                churn.with_high_risk_flag(scored, count=count)
            ),
            model,
        )

    def fit_clusters() -> clusters.ClusterModel | None:
        return clusters.fit_cluster_model(features, count=count) if cluster else None

    (clv_df, churn_model), cluster_model, score_columns = run_concurrently(
        features.sparkSession,
        [
            score_churn_and_clv,
            fit_clusters,
            lambda: build_score_columns(features, rfm.RFM_SCORE_SPECS),
        ],
    )
    customers = rfm.with_segment(clv_df.withColumns(score_columns))
    if cluster_model:
        customers = cluster_model.assign(customers)
    else:
        customers = customers.withColumn("cluster_id", F.lit(None).cast("int"))
    return Analysis(materialize(customers), churn_model)


def publish_insights(warehouse: Warehouse, analysis: Analysis) -> DataFrame:
    """Write the insights document to the warehouse and return it as read back from storage."""
    path = f"{warehouse.root}/{INSIGHTS_FILE}"
    document = insights.build_insights_document(
        warehouse.shop().customers, analysis.customers
    )
    documents.write_json_document(document, path)
    return documents.read_json_document(warehouse.spark, path, document.schema)


def customer_analytics(
    warehouse: Warehouse, as_of: date, min_lifetime_days: int = 1
) -> dict[str, DataFrame]:
    """Analyse the customers and publish the insights document, reports and segments table."""
    analysis = analyse(warehouse.shop(), as_of, min_lifetime_days)
    results = {**analysis.reports(), SEGMENTS_TABLE: analysis.segments()}
    published, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.publish(results),
            lambda: publish_insights(warehouse, analysis),
        ],
    )
    return published
