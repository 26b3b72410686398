"""A directory of named tables: the four core shop tables and the outputs that jobs publish."""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from tillwise import files
from tillwise.operators import deliveries
from tillwise.schemas import (
    CUSTOMER_SEGMENTS_SCHEMA,
    RAW_SCHEMAS,
    INGESTION_METADATA_SCHEMA,
    PRIMARY_KEYS,
    TABLE_SCHEMAS,
    TEXT,
    Shop,
    build_nullable_schema,
    with_ingestion_metadata,
)
from tillwise.scratch import new_scratch_path
from tillwise.session import run_concurrently
from tillwise.sources import dataset
from tillwise.sources.tables import Table

SEGMENTS_TABLE = "customer_segments"
DIMENSION_TABLES = ("products", "customers")
QUARANTINE_SCHEMA = build_nullable_schema(
    file_name=TEXT, line_no=LongType(), reason=TEXT, record=TEXT
)

# Options shared by every reader and writer of a table. Tables that are only ever replaced or
# appended to need no entry.
TABLE_DEFINITIONS: dict[str, dict[str, Any]] = {
    **{
        name: {"schema": TABLE_SCHEMAS[name], "key": [key]}
        for name, key in PRIMARY_KEYS.items()
    },
    **{
        f"{name}_versions": {
            "schema": with_ingestion_metadata(build_nullable_schema(**{key: TEXT})),
            "key": [key],
        }
        for name, key in PRIMARY_KEYS.items()
    },
    **{
        f"{name}_quarantine": {"schema": schema, "key": INGESTION_METADATA_SCHEMA.names}
        for name, schema in RAW_SCHEMAS.items()
    },
    **{
        f"{name}_load_quarantine": {"schema": QUARANTINE_SCHEMA}
        for name in TABLE_SCHEMAS
    },
    **{
        f"{name}_displaced": {"schema": schema}
        for name, schema in TABLE_SCHEMAS.items()
    },
    SEGMENTS_TABLE: {"schema": CUSTOMER_SEGMENTS_SCHEMA},
    "review_files_quarantine": {
        "schema": QUARANTINE_SCHEMA,
        "key": ["file_name", "line_no"],
    },
    "customer_history": {"key": ["customer_id", "moment"]},
    "monthly_buyers": {"key": ["month_date", "customer_id"]},
    "live_customer_stats": {"key": ["customer_id"]},
    "live_churn_scores": {"key": ["customer_id"]},
    "live_product_ratings": {"key": ["product_id"]},
    "live_purchase_totals": {"key": ["customer_id"]},
    "live_sales": {
        "combine": partial(
            deliveries.latest_versions, key="sale_id", summed=("records_seen",)
        )
    },
}


@dataclass(frozen=True)
class Warehouse:
    """A catalog of tables under `root`.

    The four core tables initially read from the `source` dataset, if given. It is never modified.
    """

    spark: SparkSession
    root: str
    source: str | None = None

    @classmethod
    def temporary(cls, spark: SparkSession, source: str | None = None) -> "Warehouse":
        """Create a warehouse on shared storage that lasts for the lifetime of the application."""
        return cls(spark, new_scratch_path(spark, "warehouse"), source)

    def table(self, name: str, **options: Any) -> Table:
        """Return the named table. `options` are passed to `Table` and override its defaults."""
        default_options = dict(TABLE_DEFINITIONS.get(name, {}))
        if name in TABLE_SCHEMAS:
            default_options["displaced"] = self.table(f"{name}_displaced")
        if self.source and name in TABLE_SCHEMAS:
            default_options["source"] = dataset.read_table(
                self.spark, self.source, name
            )
        return Table(
            self.spark, f"{self.root}/{name}", **{**default_options, **options}
        )

    def shop(self, before: str | None = None) -> Shop:
        """Read the four core tables, optionally as they were before the commits labelled `before`.

        Products and customers are deduplicated by ID, keeping the latest load, so joining to them
        cannot fan out sales rows.
        """
        tables = {name: self.table(name) for name in TABLE_SCHEMAS}
        readers = (
            t.read_settled if name in DIMENSION_TABLES else t.read
            for name, t in tables.items()
        )
        return Shop(*(read(before) for read in readers))

    def names(self) -> list[str]:
        """Return the sorted names of the core tables and of all other tables with a commit."""
        markers = files.list_paths(
            self.spark, f"{self.root}/[a-z]*/[0-9]*_*_*/_SUCCESS"
        )
        committed_names = {marker.split(posixpath.sep)[-3] for marker in markers}
        return sorted(committed_names | set(TABLE_SCHEMAS))

    def publish(
        self, results: Mapping[str, DataFrame], label: str = ""
    ) -> dict[str, DataFrame]:
        """Replace one table per result, and return the results as stored."""
        write_tasks = (
            partial(self.table(name).replace, df, label) for name, df in results.items()
        )
        return dict(zip(results, run_concurrently(self.spark, write_tasks)))

    def sql(self, query: str, **parameters: Any) -> DataFrame:
        """Register every table as a temp view and run `query`, binding `:name` parameters."""
        for name in self.names():
            self.table(name).read().createOrReplaceTempView(name)
        return self.spark.sql(query, args=parameters or None)
