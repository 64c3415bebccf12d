"""Jobs that generate synthetic tables, write them as headerless CSV and return the written data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens.functions.fields import contains_separator
from kithlens.generation import tables
from kithlens.operators.joins import union_all
from kithlens.sources.delimited import REPLACED_DIR, read_table_csv, write_table_csv
from kithlens.sources.tables import save_table
from kithlens.sources.vocabulary import read_vocabularies


def write_profiles(
    spark: SparkSession,
    nationalities: str,
    hobbies: str,
    output: str,
    users: int = tables.USERS,
    seed: int = 0,
) -> DataFrame:
    """Generate profiles from two vocabulary files with the headers "Nationality" and "Hobby-name".

    Entries whose commas or line breaks were replaced with spaces are recorded in `<output>/_replaced`.
    """
    vocabularies = read_vocabularies(spark, nationalities, hobbies)
    profiles = _write(
        tables.generate_profiles(*vocabularies, users, seed), "profiles", output
    )
    named_vocabularies = zip(("nationality", "hobby"), vocabularies, strict=True)
    entries = union_all(
        df.select(F.lit(name).alias("word_list"), "entry")
        for name, df in named_vocabularies
    )
    save_table(
        entries.filter(contains_separator(entries.schema, ",")),
        f"{output}/{REPLACED_DIR}",
    )
    return profiles


def write_friendships(
    spark: SparkSession,
    output: str,
    users: int = tables.USERS,
    edges: int = tables.EDGES,
    seed: int = 0,
) -> DataFrame:
    """Generate an exact number of distinct friendships."""
    return _write(
        tables.generate_friendships(spark, users, edges, seed), "friendships", output
    )


def write_access_log(
    spark: SparkSession,
    output: str,
    users: int = tables.USERS,
    accesses: int = tables.ACCESSES,
    seed: int = 0,
) -> DataFrame:
    """Generate a log of page visits."""
    return _write(
        tables.generate_access_log(spark, users, accesses, seed), "access_log", output
    )


def _write(df: DataFrame, table_name: str, output: str) -> DataFrame:
    write_table_csv(df, output)
    return read_table_csv(df.sparkSession, output, table_name)
