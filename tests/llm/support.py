"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens.sources.tables import create_local_dataframe
from tests.support import read_reference_sql

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS\n",
    "no\u00a0break\u2003em\x1cfield\x85next \u00a0 \u2028 line",
    "ÉCOLE école e\u0301cole \u0301a ΟΔΟΣ İstanbul 😀😀 \U00030001 日本語のテキスト",
    "\ufeff<s> </s> <unk> <|endoftext|> a<|startoftext|>b \x00 ▁ it's 'll  \n\n  x   y ",
]

# Column names that collide with those the operators create.
CONFLICTING_COLUMNS = (
    "id n size set label score signals quality kept document spans names clean topic n_tokens probability selected "
    "ids start length offset sequence_id group shard row content cut first digest component_id"
).split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)
    syllables = "ba re lo mi tun sha ver qui don pe ast wil cro fen".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice("the of and to in is that".split())
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return "".join(
        generate_word() + rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 7, 3])[0]
        for _ in range(num_words)
    ).strip()


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], ids: Sequence | None = None
) -> DataFrame:
    texts = list(texts)
    rows = zip(ids or range(len(texts)), texts, strict=True)
    return create_local_dataframe(
        spark,
        [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in rows],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    )


def read_column_by_doc_id(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a Parquet table into a dict keyed by `doc_id`."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        zip(
            arrow_table["doc_id"].to_pylist(),
            arrow_table[column].to_pylist(),
            strict=True,
        )
    )


def run_reference_sql(query_name: str, data_dir: str) -> list[tuple]:
    """Run a query's reference SQL in DuckDB and return the rows."""
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection.sql(read_reference_sql(query_name)).fetchall()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plan_uses_python(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow|ExistingRDD",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )
