"""Parse raw text records into typed rows and deduplicate them to the latest version per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillwise.functions.parsing import PARSERS, single_line
from tillwise.operators.combining import union_by_name
from tillwise.schemas import DATE, INGESTION_METADATA_SCHEMA, TABLE_SCHEMAS

# Numeric columns that get a fill value instead of null when missing or unparseable.
ZERO_FILL_COLUMNS = frozenset(
    {
        "price",
        "unit_price",
        "total_amount",
        "discount_amount",
        "shipping_cost",
        "rating",
    }
)
# Free-text columns that are normalized to a single line.
SINGLE_LINE_COLUMNS = frozenset({"title", "review_text", "shipping_address"})


def cast_to_schema(
    records: DataFrame,
    schema: StructType,
    fill: int | None = 0,
    missing_text: str | None = None,
    date_patterns: Sequence[str] = (),
) -> DataFrame:
    """Cast string columns to the types in `schema`; other columns pass through unchanged.

    Empty and unparseable values become null, except that amounts and ratings default to `fill`.
    `missing_text` replaces missing free text, which older loads stored as `nan`.
    `date_patterns`, such as `dd/MM/yyyy`, are fallback formats for dates not in yyyy-MM-dd.
    """

    def cast_field(field: StructField) -> Column:
        raw_value = F.col(field.name)
        if field.dataType in PARSERS:
            candidates = [PARSERS[field.dataType](raw_value)]
            if field.dataType == DATE:
                candidates += [
                    F.try_to_date(F.trim(raw_value), pattern)
                    for pattern in date_patterns
                ]
            if field.name in ZERO_FILL_COLUMNS:
                candidates.append(F.lit(fill).cast(field.dataType))
            return F.coalesce(*candidates)
        if field.name in SINGLE_LINE_COLUMNS:
            return F.when(raw_value != "", single_line(raw_value)).otherwise(
                missing_text
            )
        return F.when(raw_value != "", raw_value)

    return records.withColumns({field.name: cast_field(field) for field in schema})


def unreadable_values(
    raw_tables: Mapping[str, DataFrame], prefix: str = ""
) -> DataFrame:
    """Return non-empty raw values that fail to parse and would load as null or the fill value."""

    def value_if_invalid(field: StructField) -> Column:
        raw_value = F.col(field.name)
        return F.when(
            (raw_value != "") & PARSERS[field.dataType](raw_value).isNull(), raw_value
        ).alias(field.name)

    def find_invalid_values(name: str, records: DataFrame) -> DataFrame:
        checks = [
            value_if_invalid(field)
            for field in TABLE_SCHEMAS[name]
            if field.dataType in PARSERS
        ]
        return (
            records.select(
                F.lit(prefix + name).alias("table_name"), "record_no", *checks
            )
            .unpivot(["table_name", "record_no"], None, "column_name", "raw_value")
            .filter(F.col("raw_value").isNotNull())
        )

    return union_by_name(
        *(find_invalid_values(name, records) for name, records in raw_tables.items())
    )


def is_missing_id(key: str) -> Column:
    """Check whether a record's key is null or empty, which prevents it from being merged."""
    return F.col(key).isNull() | (F.col(key) == "")


def delivery_version() -> Column:
    """Return the ingestion metadata as a sortable struct; the highest version takes precedence."""
    return F.struct(*INGESTION_METADATA_SCHEMA.names)


def latest_versions(
    records: DataFrame, key: str, summed: tuple[str, ...] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest record for each key, with `summed` columns totalled over all versions.

    Partial aggregation drops superseded versions before the shuffle, however many a key has.
    If `by` is given, records are deduplicated separately within each group of those columns.
    """
    payload_cols = [name for name in records.columns if name not in (key, *summed, *by)]
    return (
        records.groupBy(key, *by)
        .agg(
            F.max_by(F.struct(*payload_cols), delivery_version()).alias("_winner"),
            *(F.sum(name).alias(name) for name in summed),
        )
        .select(key, "_winner.*", *summed, *by)
    )


def filter_newer_versions(
    incoming_df: DataFrame, applied_df: DataFrame, key: str
) -> DataFrame:
    """Keep records whose key is new or whose version is newer than the one already applied."""
    applied_versions_df = applied_df.select(key, delivery_version().alias("_applied"))
    return (
        incoming_df.join(applied_versions_df, key, "left")
        .filter(F.col("_applied").isNull() | (delivery_version() > F.col("_applied")))
        .drop("_applied")
    )


def with_change_type(after_df: DataFrame, before_df: DataFrame, key: str) -> DataFrame:
    """Label each row as inserted, updated or unchanged. Both inputs must be unique on `key`."""
    row_struct = F.struct(*after_df.columns)
    change_type = (
        F.when(F.col("_before").isNull(), "inserted")
        .when(F.col("_before") == row_struct, "unchanged")
        .otherwise("updated")
    )
    previous_df = before_df.select(key, row_struct.alias("_before"))
    return after_df.join(previous_df, key, "left").select(
        *after_df.columns, change_type.alias("change_kind")
    )
