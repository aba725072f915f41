"""Batch and streaming readers for the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultlens.schemas import TABLE_SCHEMAS

# By default, the file source skips files more than a week older than the newest one. The trade-off of disabling
# this is that Spark tracks the name of every file seen under a checkpoint.
ALL_FILES_OPTIONS = {"maxFileAge": "100000d", "recursiveFileLookup": "true"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids inferring it from the Parquet footers."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
    # Ingested tables are partitioned by shard_no, but only the task_events schema declares that column.
    return df if name == "task_events" else df.drop("shard_no")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_folder(
    spark: SparkSession, path: str, name: str, **options: str
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under ``path``, using the schema of table ``name``."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**ALL_FILES_OPTIONS | options)
        .parquet(path)
    )
