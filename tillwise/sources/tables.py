"""Parquet tables with atomic, idempotent writes.

Every write goes to a new, numbered directory under the table's path, and is committed only once
Spark adds the `_SUCCESS` marker. Nothing is overwritten or deleted. A write may carry a label as
an idempotency key, and is skipped if a commit with that label already exists, so jobs and streams
can restart without applying a write twice. Concurrent writers are not supported.
"""

import dataclasses
import posixpath
import re
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import takewhile
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise import files
from tillwise.operators.combining import union_by_name
from tillwise.operators.joins import estimate_size_bytes, split_by_bloom_filter
from tillwise.operators.ranking import top_n_per_group
from tillwise.scratch import COMPRESSION, materialize

# Commit types. The first two are full snapshots, and a compacted snapshot has unique keys.
REPLACED = "replaced"
COMPACTED = "compacted"
APPENDED = "appended"
UPSERTED = "upserted"
# A minor compaction: one upsert that consolidates all upserts since the last full snapshot.
GATHERED = "gathered"
# Readers merge at most this many upserts. The next upsert consolidates them, or rewrites the table
# once they reach this fraction of the snapshot's size in bytes.
MAX_PENDING_UPSERTS = 16
REWRITE_SHARE = 0.1
# A larger upsert may saturate the filter in `split_by_bloom_filter`, so that most rows match.
MAX_SIFTED_BYTES = 1 << 30


class Commit(NamedTuple):
    """Metadata for a completed write."""

    number: int
    kind: str
    label: str
    path: str


@dataclasses.dataclass
class Table:
    """A versioned Parquet table with merge-on-read upserts.

    `source` supplies the base rows until the first full snapshot, so a working copy duplicates no
    data. Upserts match rows on `key`, which must not be null, and the last write wins. If `combine`
    is given, it reduces each key's rows to one instead. Appended rows that deduplication drops in
    favour of a different row with the same key are saved to `displaced`.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    key: Sequence[str] = ()
    source: DataFrame | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None
    displaced: "Table | None" = None

    def history(self, before: str | None = None) -> list[Commit]:
        """Return the commits, oldest first, up to but excluding the one labelled `before`."""
        commits = []
        for marker in files.list_paths(self.spark, f"{self.path}/[0-9]*/_SUCCESS"):
            commit_dir = posixpath.dirname(marker)
            number, kind, label = posixpath.basename(commit_dir).split("_", 2)
            commits.append(Commit(int(number), kind, label, commit_dir))
        return list(takewhile(lambda commit: commit.label != before, commits))

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return bool(label) and any(commit.label == label for commit in self.history())

    def version(self, before: str | None = None) -> int:
        """Return the latest commit number (0 if none), optionally prior to the label `before`."""
        return max((commit.number for commit in self.history(before)), default=0)

    def superseded(self) -> list[Commit]:
        """Return commits whose data readers no longer need. Their markers still record labels."""
        commits = self.history()
        return sorted(set(commits) - set(_get_active_commits(commits)))

    def read(self, before: str | None = None) -> DataFrame:
        """Read the table, optionally as it was before the commit labelled `before`."""
        return self._rows(_get_active_commits(self.history(before)))

    def read_settled(self, before: str | None = None) -> DataFrame:
        """Like `read`, but keep the latest row per key if appends may have added duplicates."""
        commits = _get_active_commits(self.history(before))
        if _is_last_commit_append(commits):
            return self._once_per_key(self._in_turns(commits))
        return self._rows(commits)

    def settle(self) -> None:
        """Compact the table to the result of `read_settled` if the last commit is an append."""
        if _is_last_commit_append(self.history()):
            self.upsert(self.read().limit(0))

    def replace(
        self, rows: DataFrame, label: str = "", once_per_key: bool = False
    ) -> DataFrame:
        """Replace the table's contents with `rows` and return the stored data.

        Set `once_per_key` if the keys are already unique, so the next upsert can skip a rewrite.
        """
        if not self.has(label):
            self._write(rows, COMPACTED if once_per_key else REPLACED, label)
        return self.read()

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append `rows` to the table and return them as stored by this or an earlier attempt."""
        existing_paths = [
            commit.path for commit in self.history() if label and commit.label == label
        ]
        return self._scan(*existing_paths or [self._write(rows, APPENDED, label)])

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Insert or update `rows`, whose keys must be unique. Leaves the table unique by key.

        Usually only `rows` are written, and they are merged on read. The table is rewritten when
        it may contain duplicate keys, or when pending upserts reach both the count and size limits.
        """
        if self.has(label):
            return
        commits = _get_active_commits(self.history())
        if not commits and self.source is None:
            self._write(rows, COMPACTED, label)
        elif not commits or commits[-1].kind in (REPLACED, APPENDED):
            self._write(self._compacted(commits, rows), COMPACTED, label)
        elif len(commits) <= MAX_PENDING_UPSERTS:
            self._write(rows, UPSERTED, label)
        elif sum(map(self._size, commits[1:])) < REWRITE_SHARE * self._size(commits[0]):
            pending_dfs = (self._scan(commit.path) for commit in commits[1:])
            self._write(self._merge(*pending_dfs, rows), GATHERED, label)
        else:
            self._write(self._merge(self._rows(commits), rows), COMPACTED, label)

    def _compacted(self, commits: list[Commit], rows: DataFrame) -> DataFrame:
        """Deduplicate the table and merge in `rows`. Rows with no key conflict skip the shuffle."""
        sequenced_df = self._in_turns(commits)
        if self.combine:
            return self._merge(self._displace(sequenced_df), rows)
        key_hash = F.xxhash64(*self.key)
        duplicate_hashes_df = (
            sequenced_df.groupBy(key_hash.alias("hash"))
            .count()
            .filter("count > 1")
            .drop("count")
        )
        # Cast to the table's key types: equal numbers of different types can hash differently.
        key_cols = (
            F.col(name).try_cast(sequenced_df.schema[name].dataType)
            for name in self.key
        )
        upsert_hashes_df = rows.select(F.xxhash64(*key_cols).alias("hash"))
        affected_df, unchanged_df = split_by_bloom_filter(
            sequenced_df, key_hash, union_by_name(duplicate_hashes_df, upsert_hashes_df)
        )
        # `_displace` reads the affected rows twice. Materializing pays off if they are a minority.
        is_small_upsert = estimate_size_bytes(rows) < min(
            estimate_size_bytes(sequenced_df) / 2, MAX_SIFTED_BYTES
        )
        if self.displaced is not None and is_small_upsert:
            affected_df = materialize(affected_df)
        return union_by_name(
            unchanged_df.drop("_turn"), self._merge(self._displace(affected_df), rows)
        )

    def _displace(self, sequenced_df: DataFrame) -> DataFrame:
        """Deduplicate by key, saving dropped rows that differ from the kept row to `displaced`."""
        if self.displaced is None:
            return self._once_per_key(sequenced_df)
        stored_df = sequenced_df.drop("_turn")
        hashes_by_key = stored_df.select(*self.key, _digest().alias("_digest")).groupBy(
            *self.key
        )
        conflict_flags_df = hashes_by_key.agg(
            (F.min("_digest") < F.max("_digest")).alias("_differ")
        )
        conflict_keys_df = conflict_flags_df.filter("_differ").select(*self.key)
        deduplicated_df = self._once_per_key(sequenced_df)
        if not conflict_keys_df.isEmpty():
            join_keys, conflict_keys_df = list(self.key), materialize(conflict_keys_df)
            conflicting_df, retained_df = (
                df.join(conflict_keys_df, join_keys, "left_semi")
                for df in (stored_df, deduplicated_df)
            )
            self.displaced.append(
                conflicting_df.subtract(retained_df), f"version-{self.version()}"
            )
        return deduplicated_df

    def _in_turns(self, commits: list[Commit]) -> DataFrame:
        """Read the table with a `_turn` sequence number that increases with each append."""
        dfs = [self._scan(commit.path) for commit in commits if commit.kind == APPENDED]
        base_commits = [commit for commit in commits if commit.kind != APPENDED]
        if base_commits or self.source is not None:
            dfs.insert(0, self._rows(base_commits))
        return union_by_name(
            *(df.withColumn("_turn", F.lit(seq)) for seq, df in enumerate(dfs))
        )

    def _once_per_key(self, sequenced_df: DataFrame) -> DataFrame:
        """Keep the latest row per key, breaking ties by row hash. Null-key rows are all kept."""
        if self.combine:
            return self.combine(sequenced_df.drop("_turn"))
        has_null_key = reduce(or_, map(F.isnull, self.key))
        order_by = [F.desc("_turn"), _digest()]
        latest_df = top_n_per_group(
            sequenced_df.filter(~has_null_key), order_by, 1, "_copy", self.key
        )
        return union_by_name(
            latest_df.drop("_copy"), sequenced_df.filter(has_null_key)
        ).drop("_turn")

    def _size(self, commit: Commit) -> int:
        return sum(
            part_file.size
            for part_file in files.matching(self.spark, f"{commit.path}/*.parquet")
        )

    def _rows(self, commits: list[Commit]) -> DataFrame:
        if commits and commits[0].kind in (REPLACED, COMPACTED):
            dfs = [self._scan(commits[0].path)]
        else:
            dfs = [] if self.source is None else [self.source]
        # An upsert after an append rewrites the table, so pending upserts always precede appends.
        if upsert_dfs := [
            self._scan(c.path) for c in commits if c.kind in (UPSERTED, GATHERED)
        ]:
            dfs = [self._merge(*dfs, *upsert_dfs)]
        if append_paths := [
            commit.path for commit in commits if commit.kind == APPENDED
        ]:
            dfs.append(self._scan(*append_paths))
        if dfs:
            return union_by_name(*dfs)
        if self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        # `limit(0)` tells the optimizer that the table is empty, so it can prune joins with it.
        return self._scan().limit(0)

    def _merge(self, base_df: DataFrame, *upsert_dfs: DataFrame) -> DataFrame:
        if self.combine:
            return self.combine(union_by_name(base_df, *upsert_dfs))
        if not self.key:
            raise ValueError(f"upserts to {self.path} cannot be merged without its key")
        changes_df = upsert_dfs[0]
        if len(upsert_dfs) > 1:
            changes_df = (
                union_by_name(
                    *(
                        df.withColumn("_turn", F.lit(seq))
                        for seq, df in enumerate(upsert_dfs)
                    )
                )
                .groupBy(*self.key)
                .agg(F.max_by(F.struct(*base_df.columns), "_turn").alias("_row"))
                .select("_row.*")
            )
        changed_keys_df = union_by_name(*(df.select(*self.key) for df in upsert_dfs))
        unchanged_df = base_df.join(changed_keys_df, list(self.key), "left_anti")
        return union_by_name(unchanged_df, changes_df).select(*base_df.columns)

    def _scan(self, *paths: str) -> DataFrame:
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        return reader.parquet(*paths)

    def _write(self, rows: DataFrame, kind: str, label: str) -> str:
        if not re.fullmatch(r"[\w.-]*", label, re.ASCII):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        self.schema = self.schema or rows.schema
        rows = rows.select(*self.schema.names)
        if rows.schema.simpleString() != self.schema.simpleString():
            raise TypeError(
                f"{self.path} holds {self.schema.simpleString()}, not {rows.dtypes}"
            )
        attempt_dirs = files.list_paths(self.spark, f"{self.path}/[0-9]*")
        commit_number = (
            int(posixpath.basename(attempt_dirs[-1]).split("_")[0]) + 1
            if attempt_dirs
            else 1
        )
        path = f"{self.path}/{commit_number:08d}_{kind}_{label}"
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(path, compression=COMPRESSION)
        return path


def _get_active_commits(commits: list[Commit]) -> list[Commit]:
    """Return the last full snapshot and the later commits not superseded by a minor compaction."""
    active_commits: list[Commit] = []
    for commit in commits:
        num_retained = {REPLACED: 0, COMPACTED: 0, GATHERED: 1}.get(
            commit.kind, len(active_commits)
        )
        active_commits[num_retained:] = [commit]
    return active_commits


def _is_last_commit_append(commits: list[Commit]) -> bool:
    return bool(commits) and commits[-1].kind == APPENDED


def _digest() -> Column:
    """Return a hash of the whole row that is sensitive to which columns are null."""
    return F.xxhash64(F.to_json(F.struct("*")))
