"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is written as Parquet to shared
storage and read back, so losing an executor recomputes at most part of one stage. All stages except
the last preserve their input columns, regardless of their names.

Null and empty texts fail the quality rules. Near-duplicate removal also drops rows with a null id
and keeps only one row per id. Mixing treats a null source or language as a separate category. Texts
are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from kithlens.llm.corpus import load_corpus_table
from kithlens.llm.jaccard_join import JaccardJoin
from kithlens.llm.mixing import sample_mixture
from kithlens.llm.quality_rules import filter_quality_documents
from kithlens.llm.queries import packing_plan
from kithlens.llm.secret_scan import redact_secrets
from kithlens.session import apply_job_defaults
from kithlens.storage.scratch import ScratchTable


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules."""
    return filter_quality_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per connected component, using a Jaccard threshold of 0.8 on five-word shingles."""
    apply_job_defaults(spark)
    return JaccardJoin(docs, width=5, percent=80).keep_one_per_component()


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker. No documents are dropped."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to flatten the distribution of sources, languages and topics."""
    return sample_mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 4096-token sequence."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", remove_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the documents table in the data directory `sf_dir`."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    checkpoint = ScratchTable(spark)
    for _, stage in STAGES:
        docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs
