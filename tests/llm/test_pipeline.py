from functools import partial

import corpus_pipeline
from kithlens.llm import __main__ as command_line
from kithlens.sources.tables import create_local_dataframe
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import run_concurrently


def test_each_stage_takes_effect(spark, tmp_path):
    clean = [generate_prose(seed, 150) for seed in range(59)] + [
        generate_prose(59, 50_000)
    ]
    # The password is made up for this test.
    leaky = (
        f"{generate_prose(60, 150)} password = not-a-real-one {generate_prose(61, 50)}"
    )
    copies = [clean[0], clean[1].upper().lower(), clean[2] + " and one more"]
    junk = [
        "### ".join(split_words(generate_prose(seed, 80))) for seed in range(70, 80)
    ]
    texts = [*clean, leaky, *copies, *junk, *EDGE_CASE_TEXTS]
    rows = [
        (i, text, ("en", None)[i % 2], (None, "a", "b")[i % 3], len(text or ""))
        for i, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        create_local_dataframe(
            spark,
            [*rows, rows[5], (None, generate_prose(90, 99), "en", "a", 0)],
            DOCUMENT_SCHEMA,
        )
    )
    columns, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results[name] = docs.orderBy("doc_id").collect()
        assert name == "packing" or docs.dtypes == columns

    ids = {name: [row.doc_id for row in found] for name, found in results.items()}
    assert ids["quality_rules"] == [None, *range(6), *range(5, 64)]
    assert ids["near_duplicates"] == ids["secret_scan"] == list(range(61))
    redacted = [*clean, leaky.replace("password = not-a-real-one", "[REDACTED]")]
    assert [(row.text, row.n_chars) for row in results["secret_scan"]] == [
        (text, len(text)) for text in redacted
    ]
    assert (
        set(results["mixing"]) <= set(results["secret_scan"])
        and len(ids["mixing"]) > 20
    )
    assert set(ids["packing"]) == set(ids["mixing"])


def test_no_documents_give_no_sequences(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []


def test_every_query_copes_with_tables_of_nothing_but_nulls(spark, tmp_path):
    tables = {
        "documents": DOCUMENT_SCHEMA,
        "labels": "doc_id bigint, quality int, toxic int",
        "embeddings": "vec_id bigint, embedding array<float>",
    }
    for name, schema in tables.items():
        rows = [(key, *[None] * schema.count(",")) for key in (0, 0, None)]
        create_local_dataframe(spark, rows, schema).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    def rows_of(name):
        command_line.run_query(
            spark,
            command_line.parse_args(
                [name, "--data", str(tmp_path), "--result", f"{tmp_path}/{name}"]
            ),
        )
        return spark.read.parquet(f"{tmp_path}/{name}").count()

    runs = run_concurrently(
        {
            query.__name__: partial(rows_of, query.__name__)
            for query in command_line.QUERIES
        }
    )
    fewer = {"near_duplicate_components": 1, "training_shards": 1, "nearest_vectors": 0}
    assert {name: run.result() for name, run in runs.items()} == dict.fromkeys(
        runs, 3
    ) | fewer
