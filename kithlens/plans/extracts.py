"""Jobs that import, export, sample or purge inactive accounts from the network's base tables."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens.functions.draws import random_uniform
from kithlens.model import BASE_TABLES, IDLE_MINUTES
from kithlens.operators.aggregates import count_by
from kithlens.operators.joins import multi_left_join
from kithlens.plans.reports import friends_per_person, inactive_users
from kithlens.sources.delimited import WriteStats, read_table_csv, write_table_csv
from kithlens.sources.tables import load_tables, save_table_if_absent, table_path
from kithlens.storage.folders import raise_if_exists


class Network(NamedTuple):
    """The three base tables."""

    profiles: DataFrame
    friendships: DataFrame
    access_log: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Network":
        """Load the base tables from a data directory."""
        return cls(*load_tables(spark, data_dir, *cls._fields))


# The person id columns of each base table.
PERSON_COLUMNS = {
    "profiles": ["id"],
    "friendships": ["person_a", "person_b"],
    "access_log": ["by_who", "what_page"],
}


def import_tables_csv(
    spark: SparkSession, profiles: str, friendships: str, access_log: str, output: str
) -> Network:
    """Import the three base tables from CSV into a data directory. Completed tables are skipped on restart."""
    return Network(
        *[
            save_table_if_absent(
                read_table_csv(spark, path, name), table_path(output, name)
            )
            for name, path in zip(
                Network._fields, (profiles, friendships, access_log), strict=True
            )
        ]
    )


def export_tables_csv(network: Network, output: str) -> dict[str, WriteStats]:
    """Write each table as CSV to `<output>/<table>` and return the line counts.

    Rows with a comma or line break in a text field are counted and written to `<output>/rejected/<table>`.
    """
    raise_if_exists(network.profiles.sparkSession, output)
    return {
        name: write_table_csv(
            table.select(BASE_TABLES[name].names),
            f"{output}/{name}",
            f"{output}/rejected/{name}",
        )
        for name, table in network._asdict().items()
    }


def sample_network(network: Network, fraction: float = 0.1, seed: int = 0) -> Network:
    """Sample a random `fraction` of the profiles, keeping exactly the friendships and visits among them."""

    def is_sampled(column: str) -> Column:
        return random_uniform(seed, "sample", column) < fraction

    sampled_profiles = network.profiles.filter(is_sampled("id"))
    edges = {}
    for name in ("friendships", "access_log"):
        src, dst = PERSON_COLUMNS[name]
        # Sampling is deterministic per id, so nearly all rows are filtered out at the scan, before the join.
        edges[name] = _filter_by_person_ids(
            getattr(network, name).filter(is_sampled(src) & is_sampled(dst)),
            name,
            sampled_profiles,
            "left_semi",
        )
    return Network(sampled_profiles, **edges)


def export_sample(
    network: Network, output: str, fraction: float = 0.1, seed: int = 0
) -> dict[str, WriteStats]:
    """Export a referentially consistent sample of the network as CSV, for testing reports."""
    return export_tables_csv(sample_network(network, fraction, seed), output)


def purge_inactive_users(
    network: Network, output: str, idle_minutes: int = IDLE_MINUTES
) -> Network:
    """Write a data directory that excludes inactive users and any friendship or visit referencing them.

    Their ids are written first, to the `purged_ids` table. A restart reuses that table and skips
    any completed output tables.
    """
    inactive_ids = inactive_users(
        network.profiles, network.access_log, idle_minutes
    ).select("id")
    purged_ids = save_table_if_absent(inactive_ids, table_path(output, "purged_ids"))
    return Network(
        *[
            save_table_if_absent(
                _filter_by_person_ids(table, name, purged_ids, "left_anti"),
                table_path(output, name),
            )
            for name, table in network._asdict().items()
        ]
    )


def activity_counts(network: Network) -> DataFrame:
    """Count the friendship rows, visits made and visits received for each profile."""
    counts = {
        "friend_count": friends_per_person(network.friendships),
        "total_accesses": count_by(network.access_log, ["by_who"]).toDF(
            "id", "total_accesses"
        ),
        "visits_received": count_by(network.access_log, ["what_page"]).toDF(
            "id", "visits_received"
        ),
    }
    return multi_left_join(
        network.profiles.select("id"),
        list(counts.values()),
        "id",
        dict.fromkeys(counts, 0),
    )


def _filter_by_person_ids(
    df: DataFrame, table_name: str, person_ids: DataFrame, how: str
) -> DataFrame:
    """Semi join or anti join a base table with `person_ids` on each of its person id columns."""
    for column in PERSON_COLUMNS[table_name]:
        df = df.join(
            person_ids.select(F.col("id").alias("person")),
            F.col(column) == F.col("person"),
            how,
        )
    return df
