"""Readers and writers for headerless text files: comma-separated tables and tab-separated results.

The format has no quoting, escaping or trimming, and an empty field is null. It is read and written
as plain text because Spark's CSV source pads short lines and accepts signs and non-ASCII digits.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from kithlens.functions.fields import (
    contains_separator,
    join_fields,
    join_sanitized_fields,
    parse_field,
    split_line,
)
from kithlens.model import BASE_TABLES
from kithlens.session import apply_job_defaults
from kithlens.storage.folders import publishing

logger = logging.getLogger(__name__)

# Output subdirectory that stores the originals of sanitized rows. Readers of the output skip it.
REPLACED_DIR = "_replaced"


class WriteStats(NamedTuple):
    """Counts of lines written and rows rejected for containing a separator or line break."""

    lines: int
    rejected: int


def split_fields(
    lines_df: DataFrame,
    line_col: str,
    schema: StructType,
    sep: str = ",",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Parse a column of delimited lines into typed columns, failing the job on a malformed line.

    By default, each line must have exactly the fields in `schema`. If `columns` is given, only those
    fields are parsed, and a line only needs enough fields to include them.
    """
    line = F.col(line_col)
    fields = F.col("_fields")
    positions = [schema.names.index(name) for name in columns or schema.names]
    has_valid_field_count = (
        F.size(fields) > max(positions) if columns else F.size(fields) == len(schema)
    )
    values = F.struct(
        *[_parse_field_or_fail(F.get(fields, i), schema[i], line) for i in positions]
    )
    row = F.when(has_valid_field_count, values).otherwise(
        _raise_parse_error("wrong number of fields", line)
    )
    # The generator blocks predicate pushdown, so every line is split once and fully validated.
    return lines_df.withColumn("_fields", split_line(line, sep)).select(
        F.inline(F.array(row))
    )


def _parse_field_or_fail(raw_value: Column, field: StructField, line: Column) -> Column:
    error = _raise_parse_error(f"malformed {field.name}", line)
    fallback = F.when(raw_value != "", error) if field.nullable else error
    return F.coalesce(parse_field(raw_value, field.dataType), fallback).alias(
        field.name
    )


def _raise_parse_error(reason: str, line: Column) -> Column:
    return F.raise_error(F.concat_ws("", F.lit(f"{reason} in line: "), line))


def read_table_csv(
    spark: SparkSession,
    path: str,
    table_name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a base table from a CSV file or directory, optionally parsing only `columns`."""
    return split_fields(
        apply_job_defaults(spark).read.text(path),
        "value",
        BASE_TABLES[table_name],
        ",",
        columns,
    )


def read_result_tsv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read all TSV files of a saved result. An empty field in a `not null` column is treated as malformed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return split_fields(spark.read.text(path), "value", schema, "\t")


def write_table_csv(
    df: DataFrame, path: str, rejects_path: str | None = None
) -> WriteStats:
    """Write a table to a new directory as comma-separated files; see `write_delimited`."""
    return write_delimited(df, path, ",", rejects_path)


def write_result_tsv(
    df: DataFrame, path: str, rejects_path: str | None = None
) -> WriteStats:
    """Write a result to a new directory as tab-separated files; see `write_delimited`."""
    return write_delimited(df, path, "\t", rejects_path)


def write_delimited(
    df: DataFrame, path: str, sep: str, rejects_path: str | None = None
) -> WriteStats:
    """Write one line per row to `path`, which must not exist and is published only once the write completes.

    A value containing the separator or a line break would shift columns. Such rows fail the job
    unless `rejects_path` is set, in which case they are written there as Parquet.
    """
    line = join_fields(df.columns, sep)
    is_unwritable = contains_separator(df.schema, sep)
    observation = Observation()
    flagged_df = df.select(
        line.alias("line"), is_unwritable.alias("unwritable")
    ).observe(
        observation,
        F.count_if(~F.col("unwritable")).alias("lines"),
        F.count_if("unwritable").alias("rejected"),
    )
    if rejects_path:
        lines_df = flagged_df.filter(~F.col("unwritable")).select("line")
    else:
        error = _raise_parse_error(
            "separator or line break inside a value", F.col("line")
        )
        lines_df = flagged_df.select(
            F.when(F.col("unwritable"), error).otherwise(F.col("line"))
        )
    with publishing(df.sparkSession, path) as staging_path:
        lines_df.write.text(staging_path)
        stats = WriteStats(**observation.get)
        if stats.rejected:
            df.filter(is_unwritable).write.parquet(rejects_path)
            logger.warning(
                "%d rows do not fit the format of %s and are kept in %s",
                stats.rejected,
                path,
                rejects_path,
            )
    logger.info("wrote %d lines to %s", stats.lines, path)
    return stats


def write_every_row(df: DataFrame, path: str, sep: str) -> int:
    """Write like `write_delimited`, but sanitize rows instead of rejecting them, and return the line count.

    Separators and line breaks inside values are replaced with spaces. The originals of the affected
    rows are saved as Parquet in the `REPLACED_DIR` subdirectory of `path`.
    """
    needs_sanitizing = contains_separator(df.schema, sep)
    observation = Observation()
    observed_df = df.observe(
        observation,
        F.count("*").alias("lines"),
        F.count_if(needs_sanitizing).alias("altered"),
    )
    with publishing(df.sparkSession, path) as staging_path:
        observed_df.select(join_sanitized_fields(df.columns, sep)).write.text(
            staging_path
        )
        counts = observation.get
        if counts["altered"]:
            df.filter(needs_sanitizing).write.parquet(f"{staging_path}/{REPLACED_DIR}")
            logger.warning(
                "%d rows of %s had characters replaced; see its %s",
                counts["altered"],
                path,
                REPLACED_DIR,
            )
    logger.info("wrote %d lines to %s", counts["lines"], path)
    return counts["lines"]
