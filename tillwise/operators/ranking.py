"""Ranking and running totals that avoid shuffling a whole table into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import Operand, zero_if_null
from tillwise.scratch import materialize


def with_running_totals(
    rows: DataFrame, order_by: Sequence[Operand], measures: Mapping[str, Column]
) -> DataFrame:
    """Add each measure's running total in `order_by` order and its grand total as `<name>_overall`.

    Rows are range-partitioned, and each partition's cumulative sum is offset by the total of the
    preceding partitions. The partitions are materialized first because Spark picks range
    boundaries by sampling, and both steps must see the same boundaries.
    """
    # Break ties by input partition id so that a heavily skewed key can span several partitions.
    partitioned = rows.withColumn("_slice", F.spark_partition_id()).repartitionByRange(
        *order_by, "_slice"
    )
    materialized = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    offset_window = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        materialized.groupBy("_slice")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            "_slice",
            *(
                zero_if_null(F.sum(name).over(offset_window)).alias(name)
                for name in measures
            ),
            *(
                F.sum(name).over(Window.partitionBy()).alias(f"{name}_overall")
                for name in measures
            ),
        )
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col(name) + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    # Safe to broadcast: there is at most one row of offsets per shuffle partition.
    return (
        materialized.join(F.broadcast(offsets), "_slice")
        .withColumns(running_totals)
        .drop("_slice")
    )


def with_row_number(
    rows: DataFrame, order_by: Sequence[Operand], name: str
) -> DataFrame:
    """Add a global 1-based row number in column `name`, ordered by `order_by`."""
    return with_running_totals(rows, order_by, {name: F.lit(1)}).drop(f"{name}_overall")


def top_n_per_group(
    rows: DataFrame,
    order_by: Sequence[Operand],
    count: int,
    name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top `count` rows per group by `order_by`, with a 1-based rank in column `name`.

    Spark keeps only `count` rows per group and task before the shuffle, so skewed groups are safe.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.select(rank.alias(name), "*").filter(F.col(name) <= count)
