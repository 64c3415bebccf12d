"""Ingest new files: assign line ids and validate the lines before they are merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens.model import LINES
from kithlens.operators.aggregates import count_by
from kithlens.operators.joins import left_join_default, union_all
from kithlens.operators.ordering import with_row_number
from kithlens.sources.incoming import (
    validate_and_quarantine,
    select_invalid_lines,
    validate_lines,
    quarantine,
)
from kithlens.sources.tables import append_files, save_table
from kithlens.storage.folders import exists, raise_if_exists
from kithlens.storage.scratch import materialize


def receive_files(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Append the lines of the text files in `inbox` to a raw lines table and return that table.

    Line ids continue from the highest stored id, ordered by file modification time, file name and
    position in the file. Files are identified by name, and lines that were already ingested are skipped.
    """
    schema = f"{LINES.toDDL()}, line_in_file bigint"
    stored = spark.read.schema(schema).parquet(
        *([table] if exists(spark, table) else [])
    )
    lines = spark.read.text(inbox).select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("value").alias("raw_line"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    ordered = with_row_number(
        materialize(lines), ["modified", "file_name", "block", "row"], "position"
    )
    file_starts = materialize(
        ordered.groupBy("file_name").agg(F.min("position").alias("start"))
    )
    indexed = ordered.join(file_starts, "file_name").withColumn(
        "line_in_file", F.col("position") - F.col("start") + 1
    )
    new_lines = with_row_number(
        indexed.join(stored, ["file_name", "line_in_file"], "left_anti"),
        ["position"],
        "line_id",
    )
    max_line_id = stored.agg(F.max("line_id")).first()[0] or 0
    append_files(
        new_lines.withColumn("line_id", F.col("line_id") + max_line_id).select(
            stored.columns
        ),
        table,
    )
    return spark.read.schema(LINES).parquet(table)


def read_access_files(access_lines: DataFrame, output: str) -> DataFrame:
    """Write valid visit lines to `<output>/visits` as typed rows, and invalid lines to `<output>/quarantine`."""
    raise_if_exists(access_lines.sparkSession, f"{output}/visits")
    return save_table(
        validate_and_quarantine(access_lines, "access_lines", f"{output}/quarantine"),
        f"{output}/visits",
    )


def quarantine_bad_lines(
    profile_lines: DataFrame,
    friendship_lines: DataFrame,
    access_lines: DataFrame,
    output: str,
) -> DataFrame:
    """Write each table's invalid lines to `<output>/quarantine` with their rejection reasons, and return them.

    Per-file counts of valid and rejected lines are written to `<output>/file_counts`.
    """
    raise_if_exists(access_lines.sparkSession, f"{output}/file_counts")
    tables = {
        "profile_lines": profile_lines,
        "friendship_lines": friendship_lines,
        "access_lines": access_lines,
    }
    invalid_lines = union_all(
        select_invalid_lines(validate_lines(lines, name))
        for name, lines in tables.items()
    )
    rejected = quarantine(invalid_lines, f"{output}/quarantine")

    # Derive the valid count as total minus rejected to avoid reading and parsing the text again.
    keys = ["table_name", "file_name"]
    all_lines = union_all(
        lines.withColumn("table_name", F.lit(name)) for name, lines in tables.items()
    )
    counts = left_join_default(
        count_by(all_lines, keys, "lines"),
        count_by(rejected, keys, "rejected_lines"),
        keys,
        {"rejected_lines": 0},
    )
    valid_count = (F.col("lines") - F.col("rejected_lines")).alias("good_lines")
    save_table(
        counts.select(*keys, valid_count, "rejected_lines"), f"{output}/file_counts"
    )
    return rejected
