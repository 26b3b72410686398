"""Exact distinct counts of the categories and brands in a group of purchases."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each product label column to the name of its distinct count column.
MEASURES = {"category": "categories_purchased", "brand": "brands_purchased"}
# Catalogues with more distinct label values than this are not bitmask-encoded.
MAX_ENCODED_LABELS = 1024
WORD_BITS = 64


class DistinctCountStrategy(NamedTuple):
    """Expressions that encode a purchase's labels (`codes`) and aggregate them (`counts`)."""

    codes: dict[str, Column]
    counts: list[Column]

    def per_product(self, products: DataFrame) -> DataFrame:
        """Return a lookup of encoded labels by `product_id`, to join to purchases."""
        return products.withColumns(self.codes).select("product_id", *self.codes)


def choose_distinct_count_strategy(products: DataFrame) -> DistinctCountStrategy:
    """Use bitmasks if label cardinality is low enough, otherwise fall back to `count_distinct`.

    Bitmasks are merged with `bit_or` in the same single shuffle as the other aggregates. With
    `count_distinct`, Spark shuffles three copies of each purchase and then shuffles a second time.
    """
    labels = products.unpivot([], list(MEASURES), "label", "value").dropna()
    distinct_labels = labels.distinct().take(MAX_ENCODED_LABELS + 1)
    if len(distinct_labels) > MAX_ENCODED_LABELS:
        counts = [
            F.count_distinct(label_col).alias(name)
            for label_col, name in MEASURES.items()
        ]
        return DistinctCountStrategy(
            {label_col: F.col(label_col) for label_col in MEASURES}, counts
        )
    codes, counts = {}, []
    for label_col, name in MEASURES.items():
        values = sorted(row.value for row in distinct_labels if row.label == label_col)
        bitmasks = {
            f"_{label_col}_bits_{offset}": encode_as_bitmask(
                label_col, values[offset : offset + WORD_BITS]
            )
            for offset in range(0, len(values), WORD_BITS)
        }
        bit_counts = (
            F.coalesce(F.bit_count(F.bit_or(mask_col)), F.lit(0))
            for mask_col in bitmasks
        )
        counts.append(sum(bit_counts, F.lit(0)).cast("long").alias(name))
        codes |= bitmasks
    return DistinctCountStrategy(codes, counts)


def encode_as_bitmask(label_col: str, values: list[str]) -> Column:
    """Return a long with the bit set at the label's index in `values`, or null if it is absent.

    `values` may hold at most 64 items.
    """
    position = F.array_position(F.lit(values), F.col(label_col)).cast("int")
    return F.when(
        position > 0, F.call_function("shiftleft", F.lit(1).cast("long"), position - 1)
    )
