"""Schemas, category labels and time units for the network's three base tables.

A person and their page share one id. `access_time` is measured in minutes ago, so smaller is more recent.
"""

from pyspark.sql.types import IntegerType, LongType, StringType, StructType

PROFILES = (
    StructType()
    .add("id", LongType(), nullable=False)
    .add("name", StringType())
    .add("nationality", StringType())
    .add("country_code", IntegerType())
    .add("hobby", StringType())
)
FRIENDSHIPS = (
    StructType()
    .add("rel_id", LongType(), nullable=False)
    .add("person_a", LongType())
    .add("person_b", LongType())
    .add("since_yymmdd", StringType())
    .add("description", StringType())
)
ACCESS_LOG = (
    StructType()
    .add("access_id", LongType(), nullable=False)
    .add("by_who", LongType())
    .add("what_page", LongType())
    .add("access_type", StringType())
    .add("access_time", LongType())
)
LINES = (
    StructType()
    .add("line_id", LongType(), nullable=False)
    .add("file_name", StringType(), nullable=False)
    .add("raw_line", StringType())
)

# Each schema's column order matches the field order in the table's CSV files.
BASE_TABLES = {
    "profiles": PROFILES,
    "friendships": FRIENDSHIPS,
    "access_log": ACCESS_LOG,
}

# Maps each table of raw `LINES` to the expected schema of its parsed lines.
LINE_TABLES = {
    "profile_lines": PROFILES,
    "friendship_lines": FRIENDSHIPS,
    "access_lines": ACCESS_LOG,
}

# All tables that a data directory can contain.
TABLES = {
    **BASE_TABLES,
    **dict.fromkeys(LINE_TABLES, LINES),
    "nationality_list": StructType().add("nationality", StringType()),
    "hobby_list": StructType()
    .add("hobby_name", StringType())
    .add("hobby_type", StringType()),
}

# Values of friendships.description.
FRIENDSHIP_KINDS = (
    "Friend",
    "College Friend",
    "Family",
    "Relative",
    "Online Friend",
    "Partner",
    "Other",
)

# Values of access_log.access_type.
ACCESS_TYPES = (
    "just viewed",
    "left a note",
    "added a friendship",
    "reported",
    "left a like",
)
VIEWED, NOTED, BEFRIENDED, REPORTED, LIKED = ACCESS_TYPES

# Headers of the value columns in the word lists.
NATIONALITY_HEADER = "Nationality"
HOBBY_HEADER = "Hobby-name"

MAX_COUNTRY_CODE = 50
MAX_ACCESS_TIME = 1_000_000

# Durations in minutes.
MINUTES_PER_DAY = 1440
MINUTES_PER_MONTH = 30 * MINUTES_PER_DAY
MINUTES_PER_QUARTER = 90 * MINUTES_PER_DAY
IDLE_MINUTES = MINUTES_PER_QUARTER
SESSION_GAP_MINUTES = 30
