"""Read a dataset directory of typed `shop_<table>.parquet` and raw `raw_<table>.parquet` tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.schemas import RAW_SCHEMAS, TABLE_SCHEMAS, Shop

TABLE_PREFIX = "shop_"
RAW_PREFIX = "raw_"


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a typed table."""
    return f"{data_dir}/{TABLE_PREFIX}{table_name}.parquet"


def get_raw_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{RAW_PREFIX}{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, without validating or cleaning it."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Read all four typed tables."""
    return Shop(*(read_table(spark, data_dir, name) for name in TABLE_SCHEMAS))


def read_raw_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table: string columns plus ingestion metadata."""
    return spark.read.schema(RAW_SCHEMAS[table_name]).parquet(
        get_raw_table_path(data_dir, table_name)
    )


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all four raw tables, keyed by table name."""
    return {name: read_raw_table(spark, data_dir, name) for name in TABLE_SCHEMAS}
