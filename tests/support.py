"""Helpers for building small test tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.schemas import DATE, RAW_SCHEMAS, MONEY, TABLE_SCHEMAS
from tillwise.sources.tables import Table

SCHEMAS = {
    **{f"shop_{name}": schema for name, schema in TABLE_SCHEMAS.items()},
    **{f"raw_{name}": schema for name, schema in RAW_SCHEMAS.items()},
}
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# Codegen takes longer than running a plan on a few rows, so the session uses interpreted mode.
# Tests that compare full query results re-enable codegen.
INTERPRETED_CONF = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}
CODEGEN_CONF = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "FALLBACK",
}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts, parsing date and money strings. Missing columns are null."""
    parsers = {DATE: date.fromisoformat, MONEY: Decimal}

    def parse_value(name, value):
        parser = parsers.get(schema[name].dataType)
        return parser(value) if parser and isinstance(value, str) else value

    typed_rows = [
        {name: parse_value(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_dataset(folder, **tables):
    """Write a Parquet dataset and return its path. Unspecified tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def record(number, hour=0, month=7, **fields):
    """Build a raw input record with a record number and ingestion timestamp."""
    received_at = datetime(2025, month, 1, hour, tzinfo=UTC)
    return {"record_no": number, "received_at": received_at, **fields}


def sql(folder, statement):
    """Run a DuckDB statement against a dataset and return the result as an Arrow table."""
    with duckdb.connect(config={"threads": 1}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def to_sorted_tuples(data):
    """Return the rows of a DataFrame or Arrow table as sorted tuples.

    Floats are excluded from the sort key so that rounding error cannot affect the order.
    """
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
    )


def index_by_customer(table):
    return table.to_pandas().set_index("customer_id").sort_index()


def assert_tables_equal(actual, expected):
    """Assert that column names, types and rows match, within floating-point tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def measure_rows_read(spark, action):
    """Run an action and return the number of rows read from files, per Spark's task metrics."""
    return _measure_task_metric(spark, action, lambda stage: stage.inputRecords())


def measure_shuffle_bytes(spark, action):
    """Run an action and return its total shuffle write bytes."""
    return _measure_task_metric(spark, action, lambda stage: stage.shuffleWriteBytes())


def _measure_task_metric(spark, action, get_metric):
    def get_stage_metrics():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
        return {
            stage.stageId(): get_metric(stage)
            for stage in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
                stages
            )
        }

    baseline = get_stage_metrics()
    action()
    return sum(
        value
        for stage_id, value in get_stage_metrics().items()
        if stage_id not in baseline
    )


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stopping(table_name, nth=1, after_write=False):
    """Inject a failure just before or after the nth write to a table; expect the block to raise."""
    original_write, write_calls = Table._write, []

    def failing_write(table, *args):
        if table.path.endswith(f"/{table_name}"):
            write_calls.append(table.path)
            if len(write_calls) == nth:
                if after_write:
                    original_write(table, *args)
                raise SimulatedJobFailure("stopped on purpose")
        return original_write(table, *args)

    expect_failure = pytest.raises(Exception, match="stopped on purpose")
    with pytest.MonkeyPatch.context() as monkeypatch, expect_failure:
        monkeypatch.setattr(Table, "_write", failing_write)
        yield
