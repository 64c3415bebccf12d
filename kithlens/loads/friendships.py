"""Incrementally load friendship lines into a store, which is seeded from the base table on the first load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.model import FRIENDSHIPS
from kithlens.operators.aggregates import first_per_key
from kithlens.operators.edges import with_ordered_endpoints
from kithlens.operators.joins import filter_new_records
from kithlens.sources.incoming import validate_and_quarantine
from kithlens.storage.scratch import materialize
from kithlens.storage.versions import AppendTable


def merge_friendships(
    friendships: DataFrame, friendship_lines: DataFrame, store: str
) -> DataFrame:
    """Atomically append new pairs from `friendship_lines` to `<store>/friendships` and return the table.

    Existing rows are never rewritten. `added` flags the rows loaded from `friendship_lines`, and invalid
    lines are written to `<store>/quarantine`.
    """
    table = AppendTable(
        friendships.sparkSession,
        f"{store}/friendships",
        f"{FRIENDSHIPS.toDDL()}, added boolean",
    )
    if not table.exists():
        table.append(friendships.withColumn("added", F.lit(False)))
    incoming = validate_and_quarantine(
        friendship_lines, "friendship_lines", f"{store}/quarantine"
    )
    new_records = materialize(new_friendships(table.read(), incoming))
    if not new_records.isEmpty():
        table.append(new_records.withColumn("added", F.lit(True)))
    return table.read()


def new_friendships(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming records with a new `rel_id` and a new pair of distinct people.

    Records are deduplicated by `rel_id` and then by pair, keeping the lowest `line_id` each time.
    """
    new_id_records = filter_new_records(
        first_per_key(incoming, ["rel_id"], "line_id"), stored, "rel_id"
    )
    pair_key = ["low_id", "high_id"]
    candidates = first_per_key(
        with_ordered_endpoints(new_id_records, "person_a", "person_b"),
        pair_key,
        "line_id",
    )
    return filter_new_records(
        candidates, with_ordered_endpoints(stored, "person_a", "person_b"), pair_key
    ).select(FRIENDSHIPS.names)
