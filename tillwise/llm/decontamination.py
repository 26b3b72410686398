"""Detect and remove training documents that overlap with a benchmark.

Each task builds a suffix array over a shard of its documents and binary-searches it for every
suffix of every benchmark item. The benchmark is broadcast to avoid shuffling the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillwise.llm import arrays, suffix_arrays
from tillwise.llm.execution import (
    document_key,
    map_text_blocks,
    temp_column_name,
    text_bytes,
)
from tillwise.llm.texts import LETTERS_AND_DIGITS, Texts
from tillwise.operators.joins import join_dimensions
from tillwise.scratch import materialize

OCCURRENCE_BATCH_SIZE = 1 << 19
_MATCH_RESULT_SCHEMA = """n_words long, hits array<struct<start: long, end: long>>,
    matches array<struct<item_id: string, length: long, start: long, item_start: long>>"""


@dataclass(frozen=True)
class ContaminationConfig:
    """Contamination thresholds. `shard_bytes` and `block_bytes` never affect the results."""

    # Minimum match length in consecutive words. A shorter item must match in full.
    window: int = 13
    # A document is contaminated if matches cover at least this percentage of its words.
    min_percent: float = 5
    # Bytes of text indexed per suffix array. A task needs about 25 times as much memory.
    shard_bytes: int = 1 << 21
    # Maximum bytes of benchmark text per broadcast. Each additional block rescans the corpus.
    block_bytes: int = 1 << 24


class _BenchmarkBlock(NamedTuple):
    """An encoded block of benchmark items. Word ids start at 1 and a sentinel ends each item."""

    ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    offsets: np.ndarray


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add columns describing overlap with `benchmark(item_id, text)` to every row, whatever its id.

    - `n_words`: the number of words (runs of letters and digits). Matching ignores ASCII case.
    - `n_hit`: the number of words covered by a match.
    - `contaminated`: whether the matches cover at least `rule.min_percent` of the words.
    - `item_ids`: the ids of the matched items, as sorted strings.
    - `matches`: the longest exact match per item, with ties going to the earliest, as
      `(item_id, length, start, item_start)` measured in words.

    Texts and items without words never match. Items that share an id are listed once. An item
    with a null id counts towards `n_hit` but is omitted from `item_ids`. An oversized text gets
    its own shard, and duplicate rows each get the result. Existing columns with these names are
    replaced. Empty `docs` produces no rows, and an empty benchmark produces no hits.
    """
    result_name = temp_column_name()
    result = F.col(result_name)
    columns = {
        "n_words": result["n_words"],
        "n_hit": _covered_length(result["hits"]),
        "item_ids": F.array_sort(
            F.array_distinct(F.array_compact(result["matches"]["item_id"]))
        ),
        "matches": F.array_sort(F.array_distinct(result["matches"])),
        "contaminated": _is_contaminated(result, rule),
    }
    return (
        _with_matches(docs, benchmark, rule, result_name)
        .withColumns(columns)
        .drop(result_name)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that `with_contamination` would flag, leaving the others unchanged."""
    result_name = temp_column_name()
    df = _with_matches(docs, benchmark, rule, result_name)
    return df.filter(~_is_contaminated(F.col(result_name), rule)).drop(result_name)


def summarize_leaked_items(report: DataFrame) -> DataFrame:
    """Aggregate `with_contamination` output to a row count and longest match per matched item."""
    match = F.struct("length", "doc_id", "start", "item_start")
    longest_match = F.min_by(match, match.withField("length", -F.col("length")))
    return (
        report.select("doc_id", F.inline("matches"))
        .groupBy("item_id")
        .agg(F.count("*").alias("quotations"), longest_match.alias("longest"))
        .select("item_id", "quotations", "longest.*")
    )


def _is_contaminated(result: Column, rule: ContaminationConfig) -> Column:
    threshold = F.greatest(result["n_words"] * rule.min_percent, F.lit(1))
    return _covered_length(result["hits"]) * 100 >= threshold


def _covered_length(ranges: Column) -> Column:
    """Count the positions covered by at least one of the ranges."""

    def add_range(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        count = acc["count"] + max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(count.alias("count"), max_end.alias("reach"))

    zero = F.lit(0).cast("long")
    initial = F.struct(zero.alias("count"), zero.alias("reach"))
    return F.aggregate(F.array_sort(ranges), initial, add_range)["count"]


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationConfig, result_name: str
) -> DataFrame:
    """Search the documents for each benchmark block and add the results as column `result_name`.

    The last (or only) block is searched lazily as part of the returned plan. Earlier blocks
    materialize results for the few documents that match, which are then joined back.
    """
    sc = docs.sparkSession.sparkContext
    join_key = temp_column_name()
    prior_name = temp_column_name()
    blocks = _benchmark_blocks(benchmark, rule.block_bytes)
    block_bc = sc.broadcast(next(blocks))
    block_results = []
    for next_block in blocks:
        result_df = docs.select(
            document_key().alias(join_key),
            _build_search_column(block_bc, rule).alias(result_name),
        )
        block_results.append(
            materialize(
                result_df.select(join_key, f"{result_name}.*").filter(
                    F.size("hits") > 0
                )
            )
        )
        block_bc.destroy()
        block_bc = sc.broadcast(next_block)
    if not block_results:
        return docs.withColumn(result_name, _build_search_column(block_bc, rule))
    fields = ("hits", "matches")
    collected = F.struct(
        *(F.flatten(F.collect_set(field)).alias(field) for field in fields)
    )
    prior_df = materialize(
        reduce(DataFrame.union, block_results)
        .groupBy(join_key)
        .agg(collected.alias(prior_name))
    )
    merged = F.col(result_name)
    for field in fields:
        combined = F.concat(
            F.col(result_name)[field], F.coalesce(F.col(prior_name)[field], F.array())
        )
        merged = merged.withField(field, combined)
    joined_df = join_dimensions(
        docs.withColumn(join_key, document_key()), {join_key: prior_df}, "left"
    )
    return (
        joined_df.withColumn(result_name, _build_search_column(block_bc, rule))
        .withColumn(result_name, merged)
        .drop(join_key, prior_name)
    )


def _benchmark_blocks(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Yield at least one encoded block. Only a single-item block can exceed `max_bytes`."""
    columns = F.col("item_id").cast("string"), text_bytes().alias("text")
    items, num_bytes = [], 0
    for item in (
        benchmark.select(*columns).filter(F.length("text") > 0).toLocalIterator()
    ):
        if items and num_bytes + len(item.text) > max_bytes:
            yield _encode_benchmark_block(items)
            items, num_bytes = [], 0
        items.append(item)
        num_bytes += len(item.text)
    yield _encode_benchmark_block(items)


def _encode_benchmark_block(items: list[Row]) -> _BenchmarkBlock:
    words, offsets = _tokenize(
        Texts.of(pa.array([item.text for item in items], pa.binary()))
    )
    vocabulary = words.unique()
    ids = pa.array([item.item_id for item in items], pa.string())
    return _BenchmarkBlock(ids, vocabulary, *_encode_words(words, offsets, vocabulary))


def _tokenize(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    spans = texts.runs(LETTERS_AND_DIGITS)
    return texts.lowered().strings(spans), spans.offsets


def _encode_words(
    words: pa.Array, offsets: np.ndarray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Map words to vocabulary ids and append a sentinel to each text.

    Out-of-vocabulary words can never match, so they are also encoded as the sentinel.
    """
    word_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy() + 1
    return np.insert(
        word_ids, offsets[1:], suffix_arrays.SENTINEL
    ), offsets + np.arange(len(offsets))


def _build_search_column(block_bc: Broadcast, rule: ContaminationConfig) -> Column:
    def kernel(shard: Texts) -> pa.Array:
        return _search_shard(shard, block_bc.value, rule.window)

    return map_text_blocks(kernel, _MATCH_RESULT_SCHEMA, block_bytes=rule.shard_bytes)


def _search_shard(shard: Texts, block: _BenchmarkBlock, window: int) -> pa.Array:
    words, offsets = _encode_words(*_tokenize(shard), block.vocabulary)
    suffix_array = suffix_arrays.build_word_suffix_array(words)
    word_to_item = arrays.segment_ids(block.offsets)
    min_lengths = np.minimum(np.diff(block.offsets) - 1, window)[word_to_item]
    candidates = suffix_arrays.find_longest_matches(
        words, suffix_array, block.words, min_lengths
    )
    occurrence_counts = candidates[:, 3] - candidates[:, 2]
    match_ends = np.zeros(len(words), np.int64)
    best = np.zeros((5, 0), np.int64)
    for batch in arrays.slices_by_size(occurrence_counts, OCCURRENCE_BATCH_SIZE):
        query_start, length = np.repeat(
            candidates[batch, :2], occurrence_counts[batch], axis=0
        ).T
        start = suffix_array[
            arrays.expand_ranges(candidates[batch, 2], occurrence_counts[batch])
        ]
        np.maximum.at(match_ends, start, start + length)
        row = np.searchsorted(offsets, start, "right") - 1
        best = np.hstack(
            [best, [row, word_to_item[query_start], -length, start, query_start]]
        )
        best = best[:, np.lexsort(best[::-1])]
        best = best[:, arrays.changes(*best[:2])]
    row, item, negated_length, start, query_start = best
    matches = arrays.struct_array(
        item_id=block.ids.take(item),
        length=-negated_length,
        start=start - offsets[row],
        item_start=query_start - block.offsets[item],
    )
    return arrays.struct_array(
        n_words=np.diff(offsets) - 1,
        hits=_hit_ranges(match_ends, offsets),
        matches=arrays.lists(matches, row, len(shard)),
    )


def _hit_ranges(match_ends: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the merged word ranges covered by matches in each text.

    `match_ends[i]` is the end of the longest match starting at position i, or 0 if there is none.
    """
    starts = np.flatnonzero(match_ends)
    starts, ends = arrays.merge_ranges(starts, match_ends[starts])
    row = np.searchsorted(offsets, starts, "right") - 1
    ranges = arrays.struct_array(start=starts - offsets[row], end=ends - offsets[row])
    return arrays.lists(ranges, row, len(offsets) - 1)
