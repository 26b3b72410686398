"""Compute exact product co-purchase counts without self-joining resellers' baskets.

A reseller's basket can span the whole catalogue, so each product gets a bitmask with one bit per
reseller. The number of resellers that bought two products is the popcount of the bitwise AND of
their masks. Only regular baskets are expanded into pairs. A pair that appears in no regular basket
can reach the top N only if it does so on reseller count alone, which is computed from the masks.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import safe_divide
from tillwise.operators.combining import union_by_name
from tillwise.operators.joins import join_dimensions
from tillwise.operators.purchases import IndexedPurchases, index_purchases
from tillwise.operators.ranking import top_n_per_group
from tillwise.operators.variety import WORD_BITS, encode_as_bitmask
from tillwise.schemas import Shop
from tillwise.scratch import materialize

PAIR = ["product", "other"]
# Target number of products per block, so that large baskets are split across tasks.
BASKET_BLOCK = 256
# Approximate number of masks and candidate products compared in each ranking task.
MASK_BLOCK, PRODUCT_BLOCK = 1 << 12, 1 << 16


def cross_sell_pairs(
    shop: Shop,
    top: int = 5,
    large_basket_threshold: int = 64,
    max_resellers: int = 512,
    numbered: IndexedPurchases | None = None,
) -> DataFrame:
    """Return each product's `top` co-purchased products by shared buyers, breaking ties by ID.

    Of the baskets with more than `large_basket_threshold` products, the `max_resellers` largest
    are encoded as bitmasks. These two parameters affect only performance, never the result.
    Pass `numbered` to reuse the output of `index_purchases` for this shop.
    """
    _, catalogue_df, purchases_df = numbered or index_purchases(shop)
    basket_sizes_df = materialize(
        purchases_df.groupBy("customer").agg(F.count("*").alias("size"))
    )
    with_size_df = join_dimensions(purchases_df, {"customer": basket_sizes_df})

    large_baskets_df = basket_sizes_df.filter(
        F.col("size") > large_basket_threshold
    ).orderBy(F.desc("size"), "customer")
    resellers = [row.customer for row in large_baskets_df.take(max_resellers)]
    totals_df = purchases_df.groupBy("product").agg(
        F.count("*").alias("buyers"), _reseller_bitmask(resellers)
    )
    products = materialize(totals_df.join(catalogue_df, "product"))
    num_words = math.ceil(len(resellers) / WORD_BITS)

    non_reseller_df = with_size_df.filter(~F.col("customer").isin(resellers))
    with_mask_df = join_dimensions(
        non_reseller_df,
        {"product": products.select("product", "mask")},
        typical=purchases_df,
    )
    shared_buyers = (F.count("*") + F.max("resellers")).alias("shared_buyers")
    top_pairs_df = _top_pairs_per_product(
        _pair_in_blocks(with_mask_df, num_words).groupBy(*PAIR).agg(shared_buyers), top
    )
    if resellers:
        grouped_pairs = union_by_name(
            top_pairs_df, _best_by_resellers(products, top)
        ).groupBy(*PAIR)
        top_pairs_df = _top_pairs_per_product(
            grouped_pairs.agg(F.max("shared_buyers").alias("shared_buyers")), top
        )
    return _with_association_metrics(
        materialize(top_pairs_df), products, basket_sizes_df.count()
    )


def _reseller_bitmask(resellers: Sequence[int]) -> Column:
    """Aggregate a group's customers into an array of 64-bit words with one bit per reseller."""
    chunks = (
        resellers[start : start + WORD_BITS]
        for start in range(0, len(resellers), WORD_BITS)
    )
    words = (
        F.zeroifnull(F.bit_or(encode_as_bitmask("customer", chunk))) for chunk in chunks
    )
    return F.array(*words).cast("array<long>").alias("mask")


def _top_pairs_per_product(pair_counts_df: DataFrame, top: int) -> DataFrame:
    non_self_pairs_df = pair_counts_df.filter(F.col("product") != F.col("other"))
    return top_n_per_group(
        non_self_pairs_df,
        [F.desc("shared_buyers"), "other"],
        top,
        "pair_rank",
        ["product"],
    )


def _pair_in_blocks(purchases_df: DataFrame, num_words: int) -> DataFrame:
    """Generate the product pairs in each basket, with the count of `resellers` that bought both."""
    num_blocks = F.ceil(F.col("size") / BASKET_BLOCK).cast("int")
    block_id = F.pmod(F.hash("product"), num_blocks).alias("block")
    block_items = F.collect_list(F.struct("product", "mask")).alias("others")
    blocks_df = purchases_df.groupBy("customer", "size", block_id).agg(block_items)
    all_block_ids = F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block")
    replicated_df = blocks_df.select(
        "customer", F.col("others").alias("own"), all_block_ids
    )
    shared_bits = (
        F.col("mask")[i].bitwiseAND(F.col("other_mask")[i]) for i in range(num_words)
    )
    return (
        replicated_df.join(blocks_df.hint("merge"), ["customer", "block"])
        .select(F.inline("own"), "others")
        .select("product", "mask", F.inline("others").alias("other", "other_mask"))
        .select(*PAIR, sum(map(F.bit_count, shared_bits), F.lit(0)).alias("resellers"))
    )


def _best_by_resellers(products: DataFrame, top: int) -> DataFrame:
    """Return each product's `top` matches by shared resellers, plus one to allow for a self-match.

    Products with the same mask have the same matches, and only the first `top + 1` of them can
    rank as a match for any product. Blocks of masks are cross joined with blocks of these
    candidates, and each task emits only the top matches per mask.
    """
    limit = top + 1
    resold_df = products.filter(F.exists("mask", lambda word: word != 0)).select(
        "product", "mask"
    )
    candidates_df = materialize(
        top_n_per_group(resold_df, ["product"], limit, "place", ["mask"])
    )
    num_candidates = candidates_df.count()
    block_counts = {
        "masks": math.ceil(num_candidates / MASK_BLOCK),
        "others": math.ceil(num_candidates / PRODUCT_BLOCK),
    }

    def build_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        block_items = F.sort_array(F.collect_list(F.struct("product", "mask"))).alias(
            side
        )
        grouped = df.groupBy(
            F.pmod(F.hash("product"), block_counts[side]).alias(f"{side}_block")
        )
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.lit(block_counts[other_side] - 1))
        )
        return grouped.agg(block_items).withColumn(
            f"{other_side}_block", other_block_ids
        )

    # Keep this function self-contained so that executors need only NumPy and Arrow.
    def rank_batches(batches):
        def unpack_block(block):
            ids, masks = block.values.flatten()
            words = masks.flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
            return ids.to_numpy(), words

        for masks, others in (
            pair for batch in batches for pair in zip(*batch.columns)
        ):
            (other_ids, other_words), matches = unpack_block(others), []
            word_columns = other_words.T.copy()
            tiebreaker = np.arange(len(other_ids))
            for product, words in zip(*unpack_block(masks)):
                overlap = np.bitwise_count(word_columns & words[:, None]).sum(
                    axis=0, dtype=np.int64
                )
                top_idx = np.argpartition(
                    tiebreaker - (overlap << 32), min(limit, len(tiebreaker)) - 1
                )[:limit]
                top_idx = top_idx[overlap[top_idx] > 0]
                matches.append(
                    [
                        np.full(len(top_idx), product),
                        other_ids[top_idx],
                        overlap[top_idx],
                    ]
                )
            yield pa.record_batch(
                list(np.hstack(matches)), ["first", "other", "shared_buyers"]
            )

    distinct_masks_df = candidates_df.filter("place = 1")
    block_pairs_df = build_blocks(distinct_masks_df, "masks", "others").join(
        build_blocks(candidates_df, "others", "masks").hint("merge"),
        ["masks_block", "others_block"],
    )
    ranked_df = block_pairs_df.select(*block_counts).mapInArrow(
        rank_batches, "first long, other long, shared_buyers long"
    )
    matches_df = (
        top_n_per_group(
            ranked_df, [F.desc("shared_buyers"), "other"], limit, "place", ["first"]
        )
        .groupBy(F.col("first").alias("product"))
        .agg(F.collect_list(F.struct("other", "shared_buyers")).alias("partners"))
        .join(distinct_masks_df, "product")
    )
    matches_by_mask_df = materialize(matches_df.select("mask", "partners"))
    return resold_df.join(matches_by_mask_df, "mask").select(
        "product", F.inline("partners")
    )


def _with_association_metrics(
    top_pairs_df: DataFrame, products: DataFrame, customer_count: int
) -> DataFrame:
    """Map product indices back to product IDs and compute each pair's confidence and lift."""
    antecedents_df = products.select("product", "product_id", "buyers")
    consequents_df = antecedents_df.toDF("other", "other_product_id", "other_buyers")
    confidence = safe_divide("shared_buyers", "buyers")
    return join_dimensions(
        top_pairs_df, {"product": antecedents_df, "other": consequents_df}
    ).select(
        "product_id",
        "pair_rank",
        "other_product_id",
        "shared_buyers",
        confidence.alias("confidence"),
        (confidence * customer_count / F.col("other_buyers")).alias("lift"),
    )
