"""Combine partial results using unions and aggregations instead of joins."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import sum_or_zero


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summary_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several summaries, each with at most one row, into a single row."""
    union_df = union_by_name(*summary_dfs)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def sum_by_key(partial_totals_df: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and sum every other column, preserving its data type."""
    measures = [field for field in partial_totals_df.schema if field.name not in keys]
    return partial_totals_df.groupBy(*keys).agg(
        *(
            sum_or_zero(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        )
    )
