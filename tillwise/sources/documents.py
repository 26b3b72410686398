"""Read and write a single nested row as a JSON document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise import files


def write_json_document(df: DataFrame, path: str) -> None:
    """Publish a single-row DataFrame as pretty-printed JSON, omitting null fields."""
    json_df = df.select(
        F.to_json(F.struct("*"), {"pretty": "true", "ignoreNullFields": "true"})
    )
    [(json_text,)] = json_df.take(2)
    with files.publishing(df.sparkSession, path) as staging_path:
        files.write_text(df.sparkSession, staging_path, json_text + "\n")


def read_json_document(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON document as a single-row DataFrame."""
    return spark.read.schema(schema).json(path, multiLine=True)
