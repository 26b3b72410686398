"""Read and write CSV with headers, using RFC 4180 quoting (doubled quotes, literal backslashes)."""

import posixpath
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise import files
from tillwise.operators.combining import union_by_name
from tillwise.operators.joins import join_dimensions
from tillwise.scratch import materialize

CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Rejection reasons: record-level first, then file-level.
OVERLONG = "too many fields"
UNCLOSED = "unclosed quote"
BAD_HEADER = "unknown or repeated column"
HIDDEN = "hidden file name"

# A quote opens a quoted value only at the start of a field. Anywhere else it is a literal.
_UNCLOSED_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_UNCLOSED_QUOTE_PATTERN}"|(?!"))[^,]*+'
_ENDS_IN_QUOTES_PATTERN = rf"^(?:{_FIELD_PATTERN},)*+{_UNCLOSED_QUOTE_PATTERN}\z"


class CsvReadResult(NamedTuple):
    """The accepted and rejected records from a CSV read.

    `accepted` has `file_name`, `absent` (columns missing from that file) and the fields as strings.
    `set_aside` holds the rejects, with `file_name`, `line_no`, `reason` and the raw `record`.
    """

    accepted: DataFrame
    set_aside: DataFrame


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Publish a DataFrame as CSV part files with headers. File name order matches row order."""
    with files.publishing(df.sparkSession, path) as staging_path:
        df.write.options(header=True, **CSV_OPTIONS).partitionBy(*partition_by).csv(
            staging_path
        )


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str], by_position: bool = False
) -> CsvReadResult:
    """Read a CSV file or directory of any size, with support for multiline values.

    Fields are mapped to columns by each file's header, ignoring order and case, or by position if
    `by_position` is set. Lines end in LF or CRLF, and empty lines are skipped. Quoted text is
    preserved verbatim. Empty and missing fields are null.

    Rejects records with too many fields, all lines from an unclosed quote onward, hidden files,
    and files whose header has an unknown or duplicate column name.
    """
    lines_df = materialize(_read_lines_with_quote_state(spark, path))
    splits_df = materialize(_resolve_split_metadata(lines_df, columns, by_position))
    enriched_df = join_dimensions(
        lines_df.drop("file", "file_name", "block"), {"split": splits_df}
    )
    records_df = _assemble_records(
        enriched_df, has_breaks=not splits_df.filter("has_breaks").isEmpty()
    )
    is_header = F.col("line_no") == F.col("file.header_line")
    positions = F.col("file.positions")
    fields = F.regexp_extract_all(
        F.concat("record", F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    rejection_reason = (
        F.when(positions.isNull(), BAD_HEADER)
        .when(F.col("is_unclosed"), UNCLOSED)
        .when(~is_header & (F.size("fields") > F.col("file.width")), OVERLONG)
    )
    # The explode blocks predicate pushdown, which would re-parse each record for every filter.
    validated_df = records_df.withColumn(
        "fields", F.explode(F.array(fields))
    ).withColumn("reason", rejection_reason)
    values = (
        _unquote_field(F.get("fields", positions[i])).alias(n)
        for i, n in enumerate(columns)
    )
    missing_columns = F.filter(
        F.lit(list(columns)), lambda _, i: positions[i] < 0
    ).alias("absent")
    accepted_df = validated_df.filter(F.isnull("reason") & ~is_header)
    rejected_df = validated_df.filter(
        F.isnotnull("reason") & (is_header | positions.isNotNull())
    )
    return CsvReadResult(
        accepted_df.select("file.file_name", missing_columns, *values),
        union_by_name(
            rejected_df.select("file.file_name", "line_no", "reason", "record"),
            _hidden(spark, path),
        ),
    )


def _read_lines_with_quote_state(spark: SparkSession, path: str) -> DataFrame:
    """Read lines and annotate them with parser state for both possible initial quote states.

    A task cannot know whether its file split starts inside a quoted value. To avoid shuffling the
    lines, it parses them speculatively, starting both outside (`plain`) and inside (`quoted`) one.
    """
    # Spark URI-encodes the file name but leaves plus signs literal, so escape them before decoding.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    value = F.col("value")
    has_quote = F.col("value").contains('"')
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        value,
        (has_quote & value.rlike(_ENDS_IN_QUOTES_PATTERN)).alias("opens"),
        (~has_quote | F.concat(F.lit('"'), value).rlike(_ENDS_IN_QUOTES_PATTERN)).alias(
            "stays_open"
        ),
    )

    # Self-contained, so that executors need only NumPy and Arrow.
    def annotate_batches(batches):
        def scan_quote_state(opens, stays_open, was_open, record_offset):
            """Return each line's record number, single-line flag and ending quote state.

            Each line either sets the quote state unconditionally, preserves it, or toggles it.
            """
            flipped = np.logical_xor.accumulate(opens & ~stays_open)
            last_reset_idx = np.maximum.accumulate(
                np.arange(1, len(opens) + 1) * (opens == stays_open)
            )
            is_open = np.append(was_open, opens ^ flipped)[last_reset_idx] ^ flipped
            starts_record = ~np.append(was_open, is_open[:-1])
            return (
                record_offset + np.cumsum(starts_record),
                starts_record & ~is_open,
                is_open,
            )

        current_split = None
        state_fields = ["record", "whole", "open"]
        for batch in batches:
            split_ids = batch["split"].to_numpy()
            boundaries = [
                0,
                *np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1,
                len(split_ids),
            ]
            for chunk in (
                batch[start:end] for start, end in zip(boundaries, boundaries[1:])
            ):
                if current_split != chunk["split"][0]:
                    current_split, line_count, states = (
                        chunk["split"][0],
                        0,
                        [(False, 0), (True, 0)],
                    )
                *passthrough_columns, opens, stays_open = chunk.columns
                scans = [
                    scan_quote_state(np.array(opens), np.array(stays_open), *s)
                    for s in states
                ]
                states = [
                    (is_open[-1], record_numbers[-1])
                    for record_numbers, _, is_open in scans
                ]
                state_arrays = [
                    pa.StructArray.from_arrays(scan, state_fields) for scan in scans
                ]
                line_numbers = line_count + np.arange(1, len(chunk) + 1)
                line_count = line_count + len(chunk)
                column_names = [*chunk.schema.names[:-2], "line", "plain", "quoted"]
                yield pa.record_batch(
                    [*passthrough_columns, line_numbers, *state_arrays], column_names
                )

    state_type = "struct<record: long, whole: boolean, open: boolean>"
    passthrough_schema = (
        "file string, file_name string, block long, split long, value string"
    )
    return lines_df.mapInArrow(
        annotate_batches,
        f"{passthrough_schema}, line long, plain {state_type}, quoted {state_type}",
    )


def _resolve_split_metadata(
    lines_df: DataFrame, columns: Sequence[str], by_position: bool
) -> DataFrame:
    """Resolve each split's initial quote state, line and record offsets, and `file` metadata.

    `has_breaks` is true if the split contains a continuation line of a multiline record.
    """
    non_empty_line_no = F.when(~F.col("value").isin("", "\r"), F.col("line"))
    splits_df = lines_df.groupBy("file", "file_name", "block", "split").agg(
        F.max("line").alias("lines"),
        F.min(non_empty_line_no).alias("first_line"),
        F.min_by("value", non_empty_line_no).alias("first_value"),
        *(
            F.max_by(state_col, "line").alias(state_col)
            for state_col in ("plain", "quoted")
        ),
    )
    file_window = Window.partitionBy("file")
    running_window = file_window.orderBy("block")
    opens = F.col("plain.open")
    stays_open = F.col("quoted.open")
    flipped = F.count_if(opens & ~stays_open).over(running_window) % 2 == 1
    last_reset_state = F.last(
        F.when(opens == stays_open, opens != F.col("flipped")), True
    ).over(running_window)
    record_count = F.when(F.col("begins_open"), F.col("quoted")).otherwise(
        F.col("plain")
    )["record"]
    ends_open = F.max_by("is_open", "block").over(file_window)
    header = F.min_by("first_value", F.col("lines_before") + F.col("first_line")).over(
        file_window
    )
    file_metadata = F.struct(
        F.xxhash64("file").alias("path_hash"),
        "file_name",
        F.min(F.col("lines_before") + F.col("first_line"))
        .over(file_window)
        .alias("header_line"),
        F.when(ends_open, F.sum(record_count).over(file_window)).alias(
            "unclosed_record"
        ),
        *_parse_header(
            F.lit(",".join(columns)) if by_position else F.col("header"), columns
        ),
    )
    return (
        splits_df.withColumn("flipped", flipped)
        .withColumn(
            "lines_before", F.sum("lines").over(running_window) - F.col("lines")
        )
        .withColumn(
            "is_open", F.coalesce(last_reset_state, F.lit(False)) != F.col("flipped")
        )
        .withColumns(
            {
                "begins_open": F.lag("is_open", 1, False).over(running_window),
                "header": header,
            }
        )
        .withColumns(
            {
                "records_before": F.sum(record_count).over(running_window)
                - record_count,
                "file": file_metadata,
            }
        )
        .withColumn("has_breaks", record_count < F.col("lines"))
        .select(
            "split",
            "begins_open",
            "lines_before",
            "records_before",
            "has_breaks",
            "file",
        )
    )


def _parse_header(header: Column, columns: Sequence[str]) -> tuple[Column, Column]:
    """Return the header's field count (`width`) and each column's index (`positions`).

    A missing column has index -1, and `positions` is null if the header is invalid.
    """
    header_names = F.split(F.lower(F.regexp_replace(header, r'[\s"]', "")), ",")
    expected_names = [name.lower() for name in columns]
    positions = F.array(
        *(
            (F.array_position(header_names, name) - 1).cast("int")
            for name in expected_names
        )
    )
    is_valid = F.size(F.array_intersect(header_names, F.lit(expected_names))) == F.size(
        header_names
    )
    return F.size(header_names).alias("width"), F.when(is_valid, positions).alias(
        "positions"
    )


def _assemble_records(lines_df: DataFrame, has_breaks: bool) -> DataFrame:
    """Assemble lines into records.

    Only lines of multiline records are shuffled, in a separate pass that runs only if `has_breaks`.
    """
    line_state = F.when(F.col("begins_open"), F.col("quoted")).otherwise(F.col("plain"))
    record_number = F.col("records_before") + line_state["record"]
    numbered_df = lines_df.withColumns(
        {
            "line_no": F.col("lines_before") + F.col("line"),
            "is_unclosed": record_number.eqNullSafe(F.col("file.unclosed_record")),
        }
    )
    is_single_line = line_state["whole"] | F.col("is_unclosed")
    value = F.col("value")
    record_dfs = [numbered_df.filter(is_single_line & ~value.isin("", "\r"))]
    if has_breaks:
        sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "value")))[
            "value"
        ]
        record_dfs.append(
            numbered_df.filter(~is_single_line)
            .groupBy("file", "is_unclosed", record_number)
            .agg(
                F.min("line_no").alias("line_no"),
                F.array_join(sorted_lines, "\n").alias("value"),
            )
        )
    record = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    return union_by_name(*record_dfs).select(
        "file", "line_no", "is_unclosed", record.alias("record")
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )


def _hidden(spark: SparkSession, directory: str) -> DataFrame:
    """Return a rejection row for each hidden CSV file (`_` or `.` prefix), as Spark skips these."""
    file_names = [
        posixpath.basename(path)
        for path in files.list_paths(spark, f"{directory}/[_.]*.csv")
    ]
    hidden_df = spark.createDataFrame(
        pa.table({"file_name": pa.array(file_names, pa.string())})
    )
    return hidden_df.withColumns(
        {"line_no": F.lit(0).cast("long"), "reason": F.lit(HIDDEN)}
    )
