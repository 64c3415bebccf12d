"""Parse raw input lines (line_id, file_name, raw_line) into typed rows and quarantine invalid ones.

Validation uses only column expressions, so it works on both streaming and batch DataFrames.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from kithlens.functions.fields import parse_field, split_line
from kithlens.model import LINE_TABLES
from kithlens.operators.filters import drop_nulls
from kithlens.sources.tables import append_missing

QUARANTINE_SCHEMA = (
    StructType()
    .add("table_name", StringType())
    .add("line_id", LongType())
    .add("file_name", StringType())
    .add("reason", StringType())
    .add("raw_line", StringType())
)


def validate_lines(lines_df: DataFrame, table_name: str) -> DataFrame:
    """Add typed columns using the table's schema in `LINE_TABLES`, plus a rejection `reason` for invalid lines.

    The reason is the first failed check, in order: "blank", "field_count", "missing_id", "bad_number".
    """
    schema = LINE_TABLES[table_name]
    fields = F.col("fields")
    raw_values = {
        field.name: F.get(fields, position) for position, field in enumerate(schema)
    }
    values = F.struct(
        *[
            parse_field(raw_values[field.name], field.dataType).alias(field.name)
            for field in schema
        ]
    )
    # The generator blocks predicate pushdown, so a downstream filter on `reason` does not re-parse the line.
    parsed_df = lines_df.withColumn(
        "fields", split_line(F.col("raw_line"), ",")
    ).select("*", F.inline(F.array(values)))

    numeric_cols = [
        field.name for field in schema if not isinstance(field.dataType, StringType)
    ]
    reason = (
        F.when(F.col("raw_line").isNull() | (F.trim("raw_line") == ""), "blank")
        .when(F.size(fields) != len(schema), "field_count")
        .when(F.get(fields, 0) == "", "missing_id")
        .when(
            reduce(
                or_,
                [
                    (raw_values[name] != "") & F.col(name).isNull()
                    for name in numeric_cols
                ],
            ),
            "bad_number",
        )
    )
    return parsed_df.withColumns(
        {"table_name": F.lit(table_name), "reason": reason}
    ).drop("fields")


def select_valid_lines(validated_df: DataFrame) -> DataFrame:
    """Return `line_id`, `file_name` and the typed fields of lines that passed validation."""
    return validated_df.filter(F.col("reason").isNull()).drop(
        "table_name", "reason", "raw_line"
    )


def select_invalid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, projected to `QUARANTINE_SCHEMA`."""
    return drop_nulls(validated_df, "reason").select(QUARANTINE_SCHEMA.names)


def quarantine(validated_df: DataFrame, path: str) -> DataFrame:
    """Idempotently append invalid lines to the quarantine table at `path` and return that table."""
    return append_missing(
        select_invalid_lines(validated_df), path, ["table_name", "line_id"]
    )


def validate_and_quarantine(
    lines_df: DataFrame, table_name: str, quarantine_path: str
) -> DataFrame:
    """Quarantine invalid lines and return the valid ones as typed rows."""
    validated_df = validate_lines(lines_df, table_name)
    quarantine(validated_df, quarantine_path)
    return select_valid_lines(validated_df)
