"""Readers and writers for Parquet tables."""

import secrets
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithlens.model import TABLES
from kithlens.session import apply_job_defaults
from kithlens.storage.folders import (
    exists,
    is_finished,
    publishing,
    archive_incomplete_output,
)


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from `data_dir` using its schema in `TABLES`."""
    return (
        apply_job_defaults(spark)
        .read.schema(TABLES[name])
        .parquet(table_path(data_dir, name))
    )


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load the named tables from `data_dir`, in the given order."""
    return [load_table(spark, data_dir, name) for name in names]


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table, publish it only if the write succeeds, and read it back."""
    with publishing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_table_if_absent(df: DataFrame, path: str) -> DataFrame:
    """Write like `save_table`, but reuse completed output from a previous attempt and rewrite incomplete output."""
    if is_finished(df.sparkSession, path):
        return df.sparkSession.read.schema(df.schema).parquet(path)
    archive_incomplete_output(df.sparkSession, path)
    return save_table(df, path)


def append_files(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append `df` to a table as new files."""
    # Randomize the attempt ID: Hadoop commits all finished tasks under that ID, even those left by a killed job.
    write_options = {"mapreduce.job.application.attempt.id": secrets.randbelow(2**31)}
    df.write.mode("append").options(**write_options).partitionBy(*partition_by).parquet(
        path
    )


def append_missing(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append only rows whose keys are not already in the table, so retries do not create duplicates."""
    spark = df.sparkSession
    new_df = df
    if exists(spark, path):
        existing_df = spark.read.schema(df.schema).parquet(path)
        new_df = df.join(existing_df, list(keys), "left_anti").select(df.columns)
    append_files(new_df, path)
    return spark.read.schema(df.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few rows, using Arrow to avoid starting Python workers to read them."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
