"""Compact binary encoding that reduces shuffle size for IDs that are compared but never output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def pack_id(col_name: str) -> Column:
    """Encode an ID column as binary without collisions, preserving nulls.

    Canonical lowercase UUIDs shrink to about half their size. A prefix byte distinguishes them
    from other strings.
    """
    id_str = F.col(col_name).cast("string")
    uuid_bytes = F.concat(F.lit(b"\0"), F.unhex(F.replace(id_str, F.lit("-"))))
    return F.when(id_str.rlike(UUID_PATTERN), uuid_bytes).otherwise(
        F.concat(F.lit(b"\1"), id_str.cast("binary"))
    )


def with_packed_ids(df: DataFrame, *id_cols: str) -> DataFrame:
    """Encode the given ID columns with `pack_id`."""
    return df.withColumns({col_name: pack_id(col_name) for col_name in id_cols})
