"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.queries import sql_definition

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    "two words",
    "\n\n\n\n\n",
    "nul\0inside \0 and\x1cseparators\x85too",
    "Ärger İstanbul ΟΔΟΣ ǅ é ́x 中文 文本 🙂🙂 non breaking   wide　gap",
    "it's  we've\r\n<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <s> ▁ x▁ y 12345 3.14",
    " leading and trailing ",
    "x" * 5000,
    "again and " * 400,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random,
    n_words: int,
    syllables: str = "ba de fi go hu ka le mi no pu ra se ti vo",
) -> list[str]:
    """Generate random words from syllables. Short words recur often, while long words rarely do."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def create_docs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return spark.createDataFrame(
        table("documents", rows).select(["doc_id", "text"])
    ).repartition(3)


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows], pa.schema(SCHEMAS[name])
    )


def write_corpus(corpus_dir: Path, **tables: list[tuple]) -> str:
    """Write a corpus directory with three Parquet files per table. Omitted tables are written empty."""
    for name in SCHEMAS:
        (corpus_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                table(name, tables.get(name, [])[part::3]),
                corpus_dir / f"{name}.parquet/{part}.parquet",
            )
    return str(corpus_dir)


def stored(corpus_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()


def run_reference_sql(corpus_dir: str, query_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{corpus_dir}/{name}.parquet"))
        return pa.table(connection.sql(sql_definition(query_name)))
