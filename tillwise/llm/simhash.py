"""Near-duplicate detection with SimHash, using exact tiled comparison of fingerprints."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillwise.llm import arrays
from tillwise.llm.components import component_roots, spanning_forest_edges
from tillwise.llm.execution import (
    Batches,
    document_key,
    map_batches,
    map_text_blocks,
    temp_column_name,
)
from tillwise.llm.texts import NON_WHITESPACE, Texts
from tillwise.operators.joins import join_dimensions
from tillwise.scratch import materialize

FINGERPRINT_BITS = 64
SEED = 42
# Number of pairs per vectorized XOR, sized to fit in the CPU cache.
PAIR_BATCH_SIZE = 1 << 16
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class SimHash:
    """Fingerprinting and matching settings. `zone_size` and `tile_size` never affect results."""

    shingle_words: int = 3
    # Maximum Hamming distance between matching fingerprints.
    radius: int = 3
    # Target number of fingerprints per zone, and approximate maximum per tile.
    zone_size: int = 1 << 14
    tile_size: int = 1 << 10

    def __post_init__(self) -> None:
        if not 0 <= self.radius < FINGERPRINT_BITS or self.shingle_words < 1:
            raise ValueError(
                "the radius must lie in 0..63, and a shingle must hold a word"
            )


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the SimHash of the `text` column as a signed 64-bit integer.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle is `shingle_words`
    consecutive words joined by spaces, or all words of a shorter text. A bit is set if it is set
    in the XXH64 of more than half of the shingles, counting duplicates. Texts with no words hash
    to zero.
    """
    return map_text_blocks(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row, where `component_id`
    is the smallest id in the row's connected component of matching fingerprints.

    Empty and null texts have fingerprint zero and form one group. Rows with a null or duplicate id
    are matched by text like any other; `component_id` is null if every id in the group is null.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    doc_fingerprints, members = _group_fingerprints(docs, config)
    component_ids = materialize(
        members.groupBy("root").agg(F.min("first.doc_id").alias("component_id"))
    )
    components = materialize(
        join_dimensions(members, {"root": component_ids}).select(
            "fingerprint", "component_id"
        )
    )
    return join_dimensions(doc_fingerprints, {"fingerprint": components}).select(
        "doc.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Null ids sort last. Ties, such as duplicate rows, are broken by a hash of the row.
    Empty and null texts are deduplicated to a single row. Empty input returns no rows.
    """
    _, members = _group_fingerprints(docs, config)
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    representatives = members.groupBy("root").agg(
        _min_by_doc_id("first").alias(key_col)
    )
    # Spark applies a per-key limit before the shuffle, so heavily duplicated rows cause no skew.
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.struct("*").cast("string"))
    )
    # A join key with different nullability, or a semi-join, would shuffle the texts a second time.
    keyed = docs.withColumn(
        key_col, document_key().cast(representatives.schema[key_col].dataType)
    )
    deduplicated = keyed.withColumn(
        row_number_col, F.row_number().over(dedup_window)
    ).filter(F.col(row_number_col) == 1)
    return deduplicated.join(representatives.select(key_col), key_col).drop(
        key_col, row_number_col
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Return `(node, root)` edges over distinct `fingerprint` values, with the same connectivity as
    all pairs within the radius but at most one edge per fingerprint and tile pair.

    A tile holds fingerprints with the same popcount. Two tiles are compared exhaustively with XOR
    and popcount, unless their popcounts differ by more than the radius.

    Popcount pruning alone would leave almost half of all pairs, so tiles are built within zones
    (hash buckets). For each mask from `build_zone_masks`, a hash of the masked bits selects a zone.
    Two fingerprints within the radius are equal under at least one mask, so they share a zone and
    no match is missed.
    """
    num_zones = math.ceil(max(fingerprints.count(), 1) / config.zone_size)
    bucketed = fingerprints.select(
        "fingerprint", F.explode(_zone_bucket_keys(config, num_zones)).alias("cell")
    )
    tile_counts = bucketed.groupBy("cell").agg(
        F.ceil(F.count("*") / config.tile_size).alias("tiles")
    )
    oversized_buckets = {"cell": materialize(tile_counts.filter("tiles > 1"))}
    tile_count = F.coalesce("tiles", F.lit(1))
    tiles = (
        join_dimensions(bucketed, oversized_buckets, "left")
        .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), tile_count).alias("tile"))
        .agg(F.collect_list("fingerprint").alias("hosts"))
    )
    probe_tiles = tiles.select(
        F.struct("cell", "tile").alias("home"),
        F.col("hosts").alias("guests"),
        F.explode(F.sequence("cell", F.col("cell") + config.radius)).alias("cell"),
    )
    tile_pairs = (
        join_dimensions(probe_tiles, oversized_buckets, "left", typical=bucketed)
        .withColumn("tile", F.explode(F.sequence(F.lit(0), tile_count - 1)))
        .filter(F.col("home") <= F.struct("cell", "tile"))
        .join(tiles.hint("merge"), ["cell", "tile"])
    )
    compare = partial(_compare_tiles, radius=config.radius)
    return map_batches(
        tile_pairs.select("guests", "hosts"), compare, "node long, root long"
    )


def build_zone_masks(radius: int, num_zones: int) -> list[int]:
    """Build bit masks for `num_zones` zones such that at least one excludes any given `radius` bits.

    Bits are assigned round-robin to `radius + k` blocks, so at least `k` blocks match exactly, and
    each combination of `k` blocks is a mask (Manku et al., 2007). A larger `k` gives more masks
    but wider ones, which distinguish more zones. `k` is chosen to minimize comparisons: at radius
    3, four 16-bit masks up to a few billion fingerprints, then ten masks of 25 or 26 bits.
    """

    def estimate_comparisons(blocks_per_mask: int) -> float:
        load_factor = num_zones / 2 ** (
            FINGERPRINT_BITS * blocks_per_mask // (radius + blocks_per_mask)
        )
        return math.comb(radius + blocks_per_mask, blocks_per_mask) * max(
            load_factor, 1
        )

    blocks_per_mask = min(
        range(1, FINGERPRINT_BITS - radius + 1), key=estimate_comparisons
    )
    num_blocks = radius + blocks_per_mask
    blocks = [
        sum(1 << bit for bit in range(start, FINGERPRINT_BITS, num_blocks))
        for start in range(num_blocks)
    ]
    return [sum(selected) for selected in combinations(blocks, blocks_per_mask)]


def _zone_bucket_keys(config: SimHash, num_zones: int) -> Column:
    """Return one bucket key per mask, encoding the fingerprint's zone and popcount."""
    masks = (
        np.array(build_zone_masks(config.radius, num_zones), np.uint64)
        .view(np.int64)
        .tolist()
    )
    fingerprint_col = F.col("fingerprint")
    bucket_keys = []
    for mask_index, mask in enumerate(masks):
        zone = (
            F.pmod(F.xxhash64(fingerprint_col.bitwiseAND(mask)), num_zones) * len(masks)
            + mask_index
        )
        bucket_keys.append(zone * 2 * FINGERPRINT_BITS + F.bit_count(fingerprint_col))
    return F.array(*bucket_keys)


def _group_fingerprints(
    docs: DataFrame, config: SimHash
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each fingerprint's first document and component (`root`)."""
    fingerprint_col = fingerprint(config.shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(
        docs.select(document_key().alias("doc"), fingerprint_col)
    )
    distinct = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            _min_by_doc_id("doc").alias("first")
        )
    )
    roots = component_roots(
        find_near_duplicate_edges(distinct, config)
    ).withColumnRenamed("node", "fingerprint")
    members = distinct.join(roots, "fingerprint", "left")
    return doc_fingerprints, materialize(
        members.withColumn("root", F.coalesce("root", "fingerprint"))
    )


def _min_by_doc_id(key: str) -> Column:
    return F.min_by(key, F.struct(F.isnull(f"{key}.doc_id"), key))


def _compare_tiles(batches: Batches, radius: int) -> Iterator[list]:
    for batch in batches:
        tile_pairs = zip(batch["guests"], batch["hosts"])
        edges = [
            _find_tile_edges(a.values.to_numpy(), b.values.to_numpy(), radius)
            for a, b in tile_pairs
        ]
        yield list(spanning_forest_edges(np.hstack(edges)))


def _find_tile_edges(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    step = max(1, PAIR_BATCH_SIZE // len(right))
    matches = []
    for start in range(0, len(left), step):
        distances = np.bitwise_count(
            (left[start : start + step, None] ^ right).view(np.uint64)
        )
        matches.append(np.flatnonzero(distances <= radius) + start * len(right))
    left_indices, right_indices = np.divmod(np.concatenate(matches), len(right))
    return spanning_forest_edges(np.stack([left[left_indices], right[right_indices]]))


def _compute_fingerprints(texts: Texts, shingle_words: int) -> pa.Array:
    hashes, shingle_counts = _hash_shingles(texts.lowered(), shingle_words)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    # A histogram per byte takes an eighth of the steps needed to count each bit separately.
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def _hash_shingles(texts: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count of each text."""
    words = texts.runs(NON_WHITESPACE)
    word_list = pa.LargeListArray.from_arrays(
        [0, len(words.starts)], texts.strings(words)
    )
    joined = pc.binary_join(word_list, pa.scalar(b" ", pa.large_binary()))[0].as_py()
    byte_offsets = arrays.lengths_to_offsets(words.ends - words.starts + 1)
    word_counts = np.diff(words.offsets)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(widths > 0, word_counts - widths + 1, 0)
    first_words = arrays.expand_ranges(words.offsets[:-1], shingle_counts)
    bounds = zip(
        byte_offsets[first_words].data,
        (byte_offsets[first_words + np.repeat(widths, shingle_counts)] - 1).data,
    )
    hashes = (xxh64_intdigest(joined[start:end], SEED) for start, end in bounds)
    return np.fromiter(hashes, "<u8", len(first_words)), shingle_counts
