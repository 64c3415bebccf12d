"""Load corpus tables, and filter and sample their rows without shuffling document text."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens.functions.draws import random_uniform
from kithlens.operators.aggregates import count_by
from kithlens.operators.joins import broadcast_if_small
from kithlens.session import apply_job_defaults
from kithlens.sources.tables import create_local_dataframe, table_path
from kithlens.storage.scratch import ScratchTable, materialize

# Keys with more rows than this are treated as skewed and salted to spread their rows across tasks.
MAX_ROWS_PER_KEY = 16


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the `documents`, `labels` or `embeddings` table from `data_dir`, including any extra columns."""
    return apply_job_defaults(spark).read.parquet(table_path(data_dir, name))


def filter_by_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join with a materialized single-column table. `df` is not shuffled if `ids` can be broadcast."""
    (key,) = ids.columns
    return df.join(broadcast_if_small(ids), df[key] == ids[key], how)


def dedupe_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Drop rows with a null `key`, and keep the row with the smallest `order_col` (nulls first) per key.

    Duplicate detection reads only the key column, and only rows with duplicate keys are grouped.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_keys = materialize(
        count_by(df.select(key), [key]).filter(F.col("n") > 1).select(key)
    )
    if duplicate_keys.isEmpty():
        return df
    first_row = F.min_by(F.struct("*"), F.struct(order_col)).alias("first")
    deduplicated = (
        filter_by_ids(df, duplicate_keys, "left_semi")
        .groupBy(key)
        .agg(first_row)
        .select("first.*")
    )
    return filter_by_ids(df, duplicate_keys, "left_anti").union(deduplicated)


def salt_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return (row, salt) for every row of `df`, with a unique salt for rows of skewed keys, including null keys.

    Other rows get a null salt and stay in their partitions. Salted rows are materialized so that
    task retries partition them the same way.
    """
    key_hash = F.xxhash64(*[F.col("row")[name] for name in keys])
    nested = df.select(
        F.struct("*").alias("row"), F.lit(None).cast("bigint").alias("salt")
    )
    counts = count_by(nested.select(key_hash.alias("key")), ["key"])
    skewed_keys = materialize(
        counts.filter(F.col("n") > MAX_ROWS_PER_KEY).select("key")
    )
    if skewed_keys.isEmpty():
        return nested
    skewed_keys = broadcast_if_small(skewed_keys)
    join_condition = key_hash == F.col("key")
    salted = nested.join(skewed_keys, join_condition, "left_semi").withColumn(
        "salt", F.monotonically_increasing_id()
    )
    return nested.join(skewed_keys, join_condition, "left_anti").union(
        materialize(salted)
    )


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int,
    seed: int,
    max_bytes: int | None = None,
) -> DataFrame:
    """Return (doc_id, text, label) for up to `max_examples` random documents marked 0 or 1 in `labels` (doc_id, label).

    Texts are never truncated; `max_bytes` caps their total size by sampling fewer documents. Other
    labels, null ids and ids with conflicting labels are ignored. Duplicate ids count once.
    """
    mean_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    texts = dedupe_by_key(
        documents.select(F.col("doc_id").cast("bigint"), "text"), "doc_id", "text"
    )
    size_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) if max_bytes else F.lit(0)
    candidates = texts.select("doc_id", size_bytes.alias("size")).join(
        mean_labels.filter(F.col("label").isin(0, 1)), "doc_id"
    )
    table = ScratchTable(documents.sparkSession)
    byte_budget = max_bytes or 0
    candidates = table.store(
        candidates.filter(F.col("size") <= byte_budget), rows=F.count("*")
    )
    # Pre-filter so that each task does not return a full sample. The smallest random keys fall well below the threshold.
    random_key = random_uniform(seed, "example", "doc_id")
    threshold = (2 * max_examples + 100) / max(table.metrics["rows"], 1)
    sampled_rows = (
        candidates.filter(random_key < threshold)
        .orderBy(random_key, "doc_id")
        .limit(max_examples)
        .collect()
    )
    cumulative_bytes = accumulate(row.size for row in sampled_rows)
    selected = [
        (row.doc_id, int(row.label))
        for row, total in zip(sampled_rows, cumulative_bytes)
        if total <= byte_budget
    ]
    return texts.join(
        F.broadcast(
            create_local_dataframe(
                documents.sparkSession, selected, "doc_id bigint, label int"
            )
        ),
        "doc_id",
    )
