"""Queries that run the corpus operators with standard parameters on the full tables in a data directory."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens.llm.corpus import load_corpus_table
from kithlens.llm.jaccard_join import JaccardJoin
from kithlens.llm.mixing import lexical_topic, mix_documents, word_count
from kithlens.llm.packing import pack_pieces
from kithlens.llm.quality_classifier import fit_quality
from kithlens.llm.quality_rules import evaluate_quality
from kithlens.llm.search import quantize, top_k_search
from kithlens.llm.secret_scan import BASE_RULES, scan_secrets
from kithlens.llm.shards import read_sequences, write_shards
from kithlens.llm.token_counts import count_tokens
from kithlens.llm.tokens import Encoder, token_pieces
from kithlens.llm.toxicity import fit_toxicity
from kithlens.storage.scratch import materialize, new_scratch_path

SEQUENCE_TOKENS = 4096


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cell, sampling probability, and whether it is selected for the rebalanced mixture."""
    text = F.col("text")
    profiles = _documents(spark, data_dir).select(
        "doc_id",
        "source",
        "lang",
        lexical_topic(text).alias("topic"),
        word_count(text).alias("n_tokens"),
    )
    mixture = mix_documents(
        materialize(profiles), topic=F.col("topic"), tokens=F.col("n_tokens")
    )
    return mixture.select("document.doc_id", *mixture.columns[1:])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and the result of the weighted quality rules."""
    results = evaluate_quality(_documents(spark, data_dir))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `packing_plan` for all documents."""
    return packing_plan(_documents(spark, data_dir))


def packing_plan(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in 4096-token sequences, with a checksum in place of its token ids."""
    pieces = token_pieces(
        documents, Encoder("word_bpe_49k.json", end_id=2), SEQUENCE_TOKENS
    )
    digests = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(digests, SEQUENCE_TOKENS)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    counts = count_tokens(_documents(spark, data_dir), "piece_bpe_32k.model")
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours, by integer inner product, of every 50th vector."""
    vectors = materialize(quantize(load_corpus_table(spark, data_dir, "embeddings")))
    return top_k_search(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, with 20% of the labels held out from training."""
    return _fit_and_score(
        spark, data_dir, fit_toxicity, "toxic", held_out=_fold_id(5) == 0, threshold=0.5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality, with 25% of the labels held out from training."""
    return _fit_and_score(
        spark,
        data_dir,
        fit_quality,
        "quality",
        held_out=_fold_id(4) == 2,
        threshold=0.7,
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary shards of 16-bit token ids, then read back and return the sequences."""
    shard_dir = new_scratch_path(spark, "shards")
    encoder = Encoder(
        "byte_bpe_50k.json", end_id=50256, id_bytes=2, literal_specials=True
    )
    write_shards(_documents(spark, data_dir), shard_dir, encoder, SEQUENCE_TOKENS)
    return read_sequences(spark, shard_dir)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's finding count per base rule, a digest of those findings, and all detected spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(_documents(spark, data_dir).select("doc_id", "text")).select(
        "document.doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.9 on three-word shingles."""
    return (
        JaccardJoin(_documents(spark, data_dir), width=3, percent=90)
        .components()
        .drop("class_id")
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_corpus_table(spark, data_dir, "documents")


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _fit_and_score(
    spark: SparkSession,
    data_dir: str,
    fit_model: Callable,
    label_col: str,
    held_out: Column,
    threshold: float,
) -> DataFrame:
    documents = _documents(spark, data_dir)
    labels = load_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_model(
        documents, labels.select("doc_id", F.col(label_col).alias("label"))
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
