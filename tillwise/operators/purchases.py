"""Customer-product purchase pairs, indexed by integer surrogate keys to reduce shuffle size."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.features import completed
from tillwise.operators.joins import join_dimensions
from tillwise.schemas import Shop
from tillwise.scratch import materialize


class IndexedPurchases(NamedTuple):
    """Lookups from id to `customer` and `product` surrogate key, and distinct purchase pairs."""

    customers: DataFrame
    catalogue: DataFrame
    bought: DataFrame


def index_purchases(shop: Shop) -> IndexedPurchases:
    """Index completed sales of known customers and products. Product keys preserve id order."""
    surrogate_key = F.monotonically_increasing_id()
    sorted_product_ids = shop.products.select("product_id").orderBy("product_id")
    product_index = materialize(sorted_product_ids.withColumn("product", surrogate_key))
    customer_ids = shop.customers.select("customer_id").distinct()
    customer_index = materialize(customer_ids.withColumn("customer", surrogate_key))
    lookups = {"product_id": product_index, "customer_id": customer_index}
    purchases = join_dimensions(completed(shop.sales, *lookups), lookups).select(
        "customer", "product"
    )
    # Keeping each customer's rows in one file improves compression and map-side aggregation.
    return IndexedPurchases(
        customer_index,
        product_index,
        materialize(purchases.repartition("customer").distinct()),
    )
