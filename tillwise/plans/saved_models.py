"""Train and persist the cluster and churn models, and load them for batch scoring."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillwise import files
from tillwise.models import churn
from tillwise.models.clusters import ClusterModel, fit_cluster_model
from tillwise.models.forest import Forest
from tillwise.models.inputs import CHURN_FEATURES, build_active_features
from tillwise.session import run_concurrently
from tillwise.sources.warehouse import Warehouse

CLUSTER_MODEL_NAME = "cluster_model"
CHURN_MODEL_NAME = "churn_model"
SCORES_TABLE = "customer_scores"


def train(warehouse: Warehouse, as_of: date) -> bool:
    """Fit and save both models, keeping the existing ones if there are too few active customers."""
    active = build_active_features(warehouse.shop(), as_of, CHURN_FEATURES)
    training_tasks = (
        partial(train_fn, warehouse, active)
        for train_fn in (train_clusters, train_churn)
    )
    return all(run_concurrently(warehouse.spark, training_tasks))


def train_clusters(warehouse: Warehouse, active: DataFrame) -> bool:
    """Fit and save the scaler and cluster model; return False if there are too few customers."""
    if model := fit_cluster_model(active):
        model.save(warehouse.table(CLUSTER_MODEL_NAME))
    return bool(model)


def train_churn(warehouse: Warehouse, active: DataFrame) -> bool:
    """Fit and save the churn model; return False if there are too few customers."""
    if model := churn.train(active):
        with files.publishing(
            warehouse.spark, f"{warehouse.root}/{CHURN_MODEL_NAME}"
        ) as staging_path:
            model.save(staging_path)
    return bool(model)


def cluster_model(warehouse: Warehouse) -> ClusterModel | None:
    """Load the saved cluster model, or return None if it does not exist."""
    table = warehouse.table(CLUSTER_MODEL_NAME)
    return ClusterModel.load(table) if table.history() else None


def churn_model(warehouse: Warehouse) -> Forest | None:
    """Load the saved churn model, or return None if it does not exist."""
    path = f"{warehouse.root}/{CHURN_MODEL_NAME}"
    return Forest.load(path) if files.exists(warehouse.spark, path) else None


def score(warehouse: Warehouse, as_of: date) -> DataFrame | None:
    """Save and return each active customer's cluster and churn probability.

    Returns None if either saved model is missing.
    """
    kmeans_model = cluster_model(warehouse)
    forest_model = churn_model(warehouse)
    if not (kmeans_model and forest_model):
        return None
    active = build_active_features(warehouse.shop(), as_of, CHURN_FEATURES)
    return warehouse.table(SCORES_TABLE).replace(
        churn.score(forest_model, kmeans_model.place(active))
    )
