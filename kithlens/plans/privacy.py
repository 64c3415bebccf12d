"""Privacy exports: personal data archives for users and a pseudonymized dataset for analysts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.functions.calendar import floor_div
from kithlens.model import PROFILES
from kithlens.operators.aggregates import count_by
from kithlens.operators.edges import mirror_edges
from kithlens.operators.filters import drop_nulls
from kithlens.operators.joins import multi_left_join, union_all
from kithlens.operators.ordering import number_within
from kithlens.plans.extracts import PERSON_COLUMNS, Network, activity_counts
from kithlens.session import estimate_num_partitions
from kithlens.sources.tables import table_path
from kithlens.storage.folders import publishing, raise_if_exists
from kithlens.storage.scratch import materialize

_VISIT_COLUMNS = ["access_id", "what_page", "access_type", "access_time"]


def export_user_archives(
    network: Network, output: str, part_size: int = 1000
) -> DataFrame:
    """Write each user's profile, friends and visits as JSON Lines, and read the output back.

    Friends are sorted ascending, and visits newest first with one entry per `access_id`. Both lists are
    split into chunks of `part_size`, and each profile gets one document per chunk of its longer list (at
    least one). Users who fit in one document are aggregated in a single shuffle. The remaining users'
    entries are numbered across partitions, so no task holds more than one document's worth of a user's data.
    """
    spark = network.profiles.sparkSession
    raise_if_exists(spark, output)
    friends = (
        mirror_edges(network.friendships, "person_a", "person_b")
        .toDF("id", "friend")
        .filter("id != friend")
    )
    visits = drop_nulls(network.access_log, "by_who").select(
        F.col("by_who").alias("id"), *_VISIT_COLUMNS
    )
    list_sizes = union_all(count_by(df, ["id"]) for df in (friends, visits))
    multipart_ids = materialize(list_sizes.filter(F.col("n") > part_size).select("id"))
    single_part, multipart = (
        [
            df.join(multipart_ids, "id", how)
            for df in (network.profiles, friends, visits)
        ]
        for how in ("anti", "semi")
    )
    num_partitions = estimate_num_partitions(
        spark, network.access_log.count() + 2 * network.friendships.count()
    )
    parts = _build_single_part_documents(*single_part, num_partitions).unionByName(
        _build_multipart_documents(*multipart, part_size)
    )
    documents = parts.select(
        "id", "part_no", *PROFILES.names[1:], "friend_ids", "visits"
    )
    with publishing(spark, output) as staging_dir:
        documents.write.json(staging_dir, ignoreNullFields=False)
    return spark.read.json(output, documents.schema, mode="FAILFAST", encoding="UTF-8")


def _build_single_part_documents(
    profiles: DataFrame, friends: DataFrame, visits: DataFrame, num_partitions: int
) -> DataFrame:
    """Build one document per profile, for users whose lists are small enough to sort as arrays."""
    friends, visits = (
        df.repartition(num_partitions, "id").distinct().groupBy("id")
        for df in (friends, visits)
    )
    sortable_visit = F.struct(
        F.isnull("access_time"), "access_time", F.struct(*_VISIT_COLUMNS).alias("visit")
    )
    list_dfs = [
        friends.agg(F.sort_array(F.collect_list("friend")).alias("friend_ids")),
        visits.agg(
            F.sort_array(F.collect_list(sortable_visit))["visit"].alias("visits")
        ),
    ]
    defaults = dict.fromkeys(["friend_ids", "visits"], F.array())
    parts = multi_left_join(
        profiles.repartition(num_partitions, "id"),
        [df.hint("merge") for df in list_dfs],
        "id",
        defaults,
    )
    return parts.withColumn("part_no", F.lit(1))


def _build_multipart_documents(
    profiles: DataFrame, friends: DataFrame, visits: DataFrame, part_size: int
) -> DataFrame:
    """Build each profile's documents, splitting lists of any length into chunks of `part_size`."""
    visits = visits.distinct().select("id", F.struct(*_VISIT_COLUMNS).alias("visit"))
    entries = union_all(
        [
            profiles.select("id", F.lit(1).alias("position")),
            number_within(friends.distinct(), ["id"], ["friend"], "position"),
            number_within(
                visits,
                ["id"],
                [F.asc_nulls_last("visit.access_time"), "visit.access_id"],
                "position",
            ),
        ]
    )

    def collect_sorted(column: str) -> Column:
        return F.sort_array(
            F.collect_list(
                F.when(F.col(column).isNotNull(), F.struct("position", column))
            )
        )[column]

    part_no = (
        (floor_div(F.col("position") - 1, part_size) + 1).cast("int").alias("part_no")
    )
    agg_exprs = collect_sorted("friend").alias("friend_ids"), collect_sorted(
        "visit"
    ).alias("visits")
    return entries.groupBy("id", part_no).agg(*agg_exprs).join(profiles, "id")


def pseudonymize_network(
    network: Network, output: str, secret: str, k: int = 5
) -> Network:
    """Write the three tables without names, country codes, person ids or rare profile values, and read them back.

    Each person id is replaced by the SHA-256 hash of the secret and the id, so the tables still join.
    Hobbies, then nationalities, are set to null where fewer than `k` profiles share the combination
    of the two. Neither the secret nor an id-to-pseudonym mapping is written. The secret does appear
    in query plans, so this job's Spark logs are as sensitive as the secret itself.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    spark = network.profiles.sparkSession
    profiles = network.profiles.select("id", "nationality", "hobby")
    with publishing(spark, output) as staging_dir:
        for column in ("hobby", "nationality"):
            profiles = _suppress_rare_values(profiles, column, k)
        for name, table in network._replace(profiles=profiles)._asdict().items():
            hashed_ids = {
                column: F.sha2(
                    F.concat(F.lit(f"{secret}:"), F.col(column).cast("string")), 256
                )
                for column in PERSON_COLUMNS[name]
            }
            pseudonymized = table.withColumns(hashed_ids)
            if name == "profiles":
                # Profiles are usually stored in id order, so row positions would leak the original ids.
                pseudonymized = pseudonymized.repartition("id").sortWithinPartitions(
                    "id"
                )
            # Use zstd: hex digits carry only 4 bits per byte, which the default codec cannot exploit.
            pseudonymized.write.parquet(
                table_path(staging_dir, name), compression="zstd"
            )
    return Network(
        *[spark.read.parquet(table_path(output, name)) for name in Network._fields]
    )


def count_released_activity(network: Network) -> DataFrame:
    """Compute `activity_counts` for a pseudonymized network. Hex ids are aggregated as binary to halve their size."""
    tables = {
        name: table.withColumns(
            {column: F.unhex(column) for column in PERSON_COLUMNS[name]}
        )
        for name, table in network._asdict().items()
    }
    return activity_counts(Network(**tables)).withColumn("id", F.lower(F.hex("id")))


def _suppress_rare_values(profiles: DataFrame, column: str, k: int) -> DataFrame:
    # A struct join key makes the join null-safe, since null fields compare as equal.
    keyed = profiles.withColumn("combination", F.struct("nationality", "hobby"))
    frequent = materialize(count_by(keyed, ["combination"]).filter(F.col("n") >= k))
    masked = F.when(F.col("n").isNotNull(), F.col(column))
    return materialize(
        keyed.join(frequent, "combination", "left")
        .withColumn(column, masked)
        .select(profiles.columns)
    )
