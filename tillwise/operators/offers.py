"""Per-customer product recommendations for email campaigns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import rules
from tillwise.functions.arithmetic import zero_if_null, sum_or_zero
from tillwise.operators.combining import union_by_name
from tillwise.operators.joins import join_dimensions
from tillwise.operators.purchases import IndexedPurchases, index_purchases
from tillwise.operators.ranking import top_n_per_group, with_row_number
from tillwise.schemas import Shop
from tillwise.scratch import materialize


def campaign_offers(
    shop: Shop,
    customer_segments: DataFrame,
    product_pairs: DataFrame,
    num_offers: int = 3,
    numbered: IndexedPurchases | None = None,
) -> DataFrame:
    """Return the top `num_offers` unpurchased products for each segmented customer with a valid email.

    Products are ranked by `affinity`, then by buyer count in the customer's segment, then by ID.
    Affinity is the sum of shared buyers over the cross-sell `product_pairs` that link the
    customer's purchases to the product.
    Pass `numbered` to reuse a precomputed `index_purchases` result for the shop.
    """
    customer_index, product_index, purchases = numbered or index_purchases(shop)
    indexed_customers = customer_segments.select("customer_id", "rfm_segment").join(
        customer_index, "customer_id"
    )
    indexed_customers = materialize(indexed_customers)
    segment_members = indexed_customers.select("customer", "rfm_segment")
    purchases = materialize(join_dimensions(purchases, {"customer": segment_members}))
    buyer_counts = purchases.groupBy("rfm_segment", "product").agg(
        F.count("*").alias("segment_buyers")
    )
    popularity_order = ["rfm_segment", F.desc("segment_buyers"), "product"]
    ranked_products = materialize(
        with_row_number(buyer_counts, popularity_order, "place")
    )

    candidates = _generate_candidates(
        segment_members,
        purchases,
        _group_related_products(product_pairs, product_index),
        ranked_products,
        num_offers,
    )
    segment_product_key = F.concat_ws("/", "rfm_segment", "product").alias("in_segment")
    popularity = ranked_products.select(segment_product_key, "segment_buyers")
    scored_candidates = join_dimensions(
        candidates.select("*", segment_product_key), {"in_segment": popularity}, "left"
    )
    offer_order = [F.desc("affinity"), F.desc("segment_buyers"), "product"]
    top_offers = top_n_per_group(
        scored_candidates, offer_order, num_offers, "offer_rank", ["customer"]
    )
    top_offers = materialize(top_offers.drop("in_segment", "rfm_segment"))
    recipients = shop.customers.filter(~rules.invalid_email()).select(
        "customer_id", "email"
    )
    return (
        join_dimensions(top_offers, {"product": product_index})
        .join(indexed_customers.join(recipients, "customer_id"), "customer")
        .select(
            *recipients.columns,
            "rfm_segment",
            "offer_rank",
            "product_id",
            "affinity",
            zero_if_null("segment_buyers").alias("segment_buyers"),
        )
    )


def _group_related_products(
    product_pairs: DataFrame, product_index: DataFrame
) -> DataFrame:
    """Collect each product's related product indices and shared buyer counts into an `others` array."""
    pairs = materialize(
        product_pairs.select("product_id", "other_product_id", "shared_buyers")
    )
    other_product_index = product_index.toDF("other_product_id", "other")
    pairs = join_dimensions(
        pairs, {"other_product_id": other_product_index, "product_id": product_index}
    )
    related_product = F.struct(F.col("other").alias("product"), "shared_buyers")
    return materialize(
        pairs.groupBy("product").agg(F.collect_list(related_product).alias("others"))
    )


def _generate_candidates(
    segment_members: DataFrame,
    purchases: DataFrame,
    related_products: DataFrame,
    ranked_products: DataFrame,
    num_offers: int,
) -> DataFrame:
    """Return each customer's unpurchased candidate products with their `affinity`.

    Affinity is the primary sort key, so a candidate is pruned once `num_offers` others have a
    higher affinity. Ties are kept.
    """
    cross_sells = join_dimensions(purchases, {"product": related_products}).select(
        *segment_members.columns, F.inline("others")
    )
    purchase_counts = (
        union_by_name(segment_members, purchases)
        .groupBy(*segment_members.columns)
        .agg(F.count("product").alias("size"))
    )
    affinity_rank = F.rank().over(
        Window.partitionBy("customer").orderBy(F.desc("affinity"))
    )
    return materialize(
        union_by_name(
            cross_sells,
            _popular_candidates(purchase_counts, ranked_products, num_offers),
            purchases.withColumn("own", F.lit(1)),
        )
        .repartition("customer")
        .groupBy(*segment_members.columns, "product")
        .agg(
            sum_or_zero("shared_buyers").alias("affinity"), F.count("own").alias("own")
        )
        .filter("own = 0")
        .withColumn("standing", affinity_rank)
        .filter(F.col("standing") <= num_offers)
        .drop("own", "standing")
    )


def _popular_candidates(
    purchase_counts: DataFrame, ranked_products: DataFrame, num_offers: int
) -> DataFrame:
    """Return the most popular products in each customer's segment.

    Takes up to `num_offers` plus the customer's purchase count, so that enough candidates remain
    after excluding products they already bought.
    """
    rank_ranges = ranked_products.groupBy("rfm_segment").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    last_rank = F.least(F.col("first") + F.col("size") + num_offers - 1, "last")
    # Safe to broadcast: one row per segment.
    candidate_ranks = purchase_counts.join(
        F.broadcast(rank_ranges), "rfm_segment"
    ).select("customer", F.explode(F.sequence("first", last_rank)).alias("place"))
    return join_dimensions(
        materialize(candidate_ranks), {"place": ranked_products.drop("segment_buyers")}
    ).drop("place")
