"""Readers and writers for vocabularies, stored as CSV files with a header and standard quoting."""

from pyspark.sql import DataFrame, SparkSession

from kithlens.model import HOBBY_HEADER, NATIONALITY_HEADER

# Quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_vocabulary(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read `column` from a vocabulary file as `entry`, without normalizing or deduplicating values."""
    df = spark.read.csv(
        path, multiLine=True, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
    )
    if column not in df.columns:
        raise ValueError(f"{path} has no column {column!r}; its header is {df.columns}")
    renamed_cols = [
        "entry" if name == column else f"other_{i}" for i, name in enumerate(df.columns)
    ]
    return df.toDF(*renamed_cols).select("entry").fillna("")


def read_vocabularies(
    spark: SparkSession, nationality_path: str, hobby_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read the nationality and hobby vocabularies using their standard headers."""
    return read_vocabulary(
        spark, nationality_path, NATIONALITY_HEADER
    ), read_vocabulary(spark, hobby_path, HOBBY_HEADER)


def write_vocabulary(df: DataFrame, path: str) -> None:
    """Write a vocabulary to a new directory as CSV with a header row."""
    df.write.csv(path, quoteAll=True, **_CSV_OPTIONS)
