"""Synthetic base tables of any size, generated on the executors without a shuffle.

Every value is derived from the seed and the row id, so a seed produces the same rows on any cluster.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens.functions.calendar import floor_div, to_yymmdd
from kithlens.functions.draws import random_int, random_choice
from kithlens.functions.fields import replace_separators
from kithlens.model import (
    ACCESS_TYPES,
    FRIENDSHIP_KINDS,
    MAX_ACCESS_TIME,
    MAX_COUNTRY_CODE,
    PROFILES,
)
from kithlens.operators.joins import broadcast_if_small
from kithlens.operators.ordering import with_row_number

# Row counts for the standard workload.
USERS = 200_000
EDGES = 20_000_000
ACCESSES = 10_000_000

FIRST_DAY = date(1970, 1, 1)
LAST_DAY = date(2023, 12, 31)
ROWS_PER_TASK = 5_000_000

# Maximum entry count and bytes per entry for inlining a vocabulary as a query literal.
MAX_INLINE_ENTRIES, MAX_INLINE_BYTES = 10_000, 200

# Syllable components for synthetic names.
ONSETS = (
    "b",
    "br",
    "c",
    "d",
    "f",
    "g",
    "h",
    "j",
    "k",
    "l",
    "m",
    "n",
    "p",
    "r",
    "s",
    "sh",
    "t",
    "v",
    "w",
    "z",
)
VOWELS = ("a", "e", "i", "o", "u")
GIVEN_ENDINGS = ("dan", "la", "lin", "mir", "na", "nor", "ra", "ris", "sha", "ven")
SURNAME_ENDINGS = (
    "berg",
    "dale",
    "ford",
    "kov",
    "lez",
    "mont",
    "ski",
    "son",
    "tti",
    "wick",
)

# Passes of the Feistel permutation used to sample pairs; each mixes both halves of the pair index.
MIXING_PASSES = 3


def generate_profiles(
    nationalities: DataFrame, hobbies: DataFrame, users: int = USERS, seed: int = 0
) -> DataFrame:
    """Generate profiles 1 to `users`, with synthetic names and values sampled from two single-column vocabularies.

    Sampling is uniform over rows, so an entry listed twice is twice as likely. Commas and line
    breaks in entries are replaced with spaces because the file format cannot escape them.
    """
    given_name = _random_syllables(1, seed, "given"), random_choice(
        GIVEN_ENDINGS, seed, "given", "id"
    )
    surname = _random_syllables(2, seed, "surname"), random_choice(
        SURNAME_ENDINGS, seed, "surname", "id"
    )
    people = _ids(nationalities.sparkSession, users).withColumns(
        {
            "name": F.initcap(F.concat(*given_name, F.lit(" "), *surname)),
            "country_code": (
                random_int(MAX_COUNTRY_CODE, seed, "country", "id") + 1
            ).cast("int"),
        }
    )
    for column, vocabulary in {"nationality": nationalities, "hobby": hobbies}.items():
        entries = vocabulary.select(
            replace_separators(vocabulary[0], ",").alias(column)
        )
        people = (
            _with_random_entry(people, entries, seed)
            if users
            else people.withColumn(column, F.lit(""))
        )
    return people.select(PROFILES.names)


def _with_random_entry(people: DataFrame, entries: DataFrame, seed: int) -> DataFrame:
    """Add a column sampled from the sorted `entries`, using an inline array if they fit and a join otherwise."""
    (column,) = entries.columns
    inlinable_entry = F.when(F.octet_length(column) <= MAX_INLINE_BYTES, F.col(column))
    head = [
        entry
        for (entry,) in entries.select(inlinable_entry)
        .limit(MAX_INLINE_ENTRIES + 1)
        .collect()
    ]
    if not head:
        raise ValueError(f"the {column} list is empty")
    if len(head) <= MAX_INLINE_ENTRIES and None not in head:
        inline_array = F.split(F.lit(",".join(sorted(head))), ",")
        return people.withColumn(
            column,
            F.get(inline_array, random_int(len(head), seed, column, "id").cast("int")),
        )
    indexed_entries = with_row_number(entries, [column], "position")
    people = people.withColumn(
        "position", random_int(indexed_entries.count(), seed, column, "id") + 1
    )
    return people.join(broadcast_if_small(indexed_entries), "position")


def generate_friendships(
    spark: SparkSession, users: int = USERS, edges: int = EDGES, seed: int = 0
) -> DataFrame:
    """Generate exactly `edges` friendships among users 1 to `users`, with no self-loops or duplicate pairs.

    A round-robin schedule indexes every possible pair by round (`day`) and slot (`table`).
    Row i takes the i-th index of a random permutation (a Feistel network over round and slot), so
    pairs are unique without deduplication.
    """
    max_edges = users * (users - 1) // 2
    if edges > max_edges:
        raise ValueError(
            f"{users} users have only {max_edges} different pairs, not {edges}"
        )
    rounds = max(1, users - 1 + users % 2)
    slots = max(1, users // 2)
    round_idx, slot_idx = F.col("day"), F.col("table")
    pairs = _ids(spark, edges).withColumns(
        {"day": (F.col("id") - 1) % rounds, "table": floor_div(F.col("id") - 1, rounds)}
    )
    for i in range(MIXING_PASSES):
        pairs = pairs.withColumn(
            "table",
            (slot_idx + random_int(slots, seed, f"table {i}", round_idx)) % slots,
        )
        pairs = pairs.withColumn(
            "day", (round_idx + random_int(rounds, seed, f"day {i}", slot_idx)) % rounds
        )

    # Circle method: pair users at opposite positions. With an even user count, the last user is
    # fixed outside the rotation and paired, in the last slot, with that round's unmatched user.
    is_fixed_slot = 2 * slot_idx + 1 == rounds
    first_user = (
        F.when(is_fixed_slot, round_idx).otherwise(
            F.pmod(round_idx + slot_idx + 1, F.lit(rounds))
        )
        + 1
    )
    second_user = (
        F.when(is_fixed_slot, rounds).otherwise(
            F.pmod(round_idx - slot_idx - 1, F.lit(rounds))
        )
        + 1
    )
    is_swapped = random_int(2, seed, "order", "id") == 1
    day_offset = random_int((LAST_DAY - FIRST_DAY).days + 1, seed, "since", "id").cast(
        "int"
    )
    return pairs.select(
        F.col("id").alias("rel_id"),
        F.when(is_swapped, second_user).otherwise(first_user).alias("person_a"),
        F.when(is_swapped, first_user).otherwise(second_user).alias("person_b"),
        to_yymmdd(F.date_add(F.lit(FIRST_DAY), day_offset)).alias("since_yymmdd"),
        random_choice(FRIENDSHIP_KINDS, seed, "description", "id").alias("description"),
    )


def generate_access_log(
    spark: SparkSession, users: int = USERS, accesses: int = ACCESSES, seed: int = 0
) -> DataFrame:
    """Generate exactly `accesses` visits with uniformly sampled visitor, page, type and time.

    For self-visits, the page is resampled once from 0 to `users`. The log therefore contains a few
    self-visits and a few visits to page 0, which has no profile.
    """
    if accesses and users < 1:
        raise ValueError("visits need at least one user")
    visitor = random_int(users, seed, "visitor", "id") + 1
    page = random_int(users, seed, "page", "id") + 1
    return _ids(spark, accesses).select(
        F.col("id").alias("access_id"),
        visitor.alias("by_who"),
        F.when(page == visitor, random_int(users + 1, seed, "other page", "id"))
        .otherwise(page)
        .alias("what_page"),
        random_choice(ACCESS_TYPES, seed, "type", "id").alias("access_type"),
        (random_int(MAX_ACCESS_TIME, seed, "time", "id") + 1).alias("access_time"),
    )


def _ids(spark: SparkSession, rows: int) -> DataFrame:
    if rows < 0:
        raise ValueError(f"a table cannot have {rows} rows")
    return spark.range(
        1,
        rows + 1,
        numPartitions=max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_TASK),
    )


def _random_syllables(number: int, seed: int, salt: str) -> Column:
    parts = [ONSETS, VOWELS] * number
    return F.concat(
        *[
            random_choice(letters, seed, f"{salt} {i}", "id")
            for i, letters in enumerate(parts)
        ]
    )
