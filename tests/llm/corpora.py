"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "one",
    "Two Words",
    "ÉCLAIR éclair 😀 non-breaking İ ǅ",
    "nul\x00inside and\x1ccontrol\x85characters",
    "x" * 5000,
]


def table(spark: SparkSession, schema: pa.Schema, rows: Iterable[tuple]) -> DataFrame:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(2)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return table(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def write_corpus(
    data_dir: Path, texts: list[str | None], items: list[str | None]
) -> str:
    """Write a single-source ``documents`` table and a ``benchmark`` table, both with IDs starting at 0."""
    num_docs = len(texts)
    columns = {
        "doc_id": pa.array(range(num_docs), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(num_docs, pa.string()),
        "source": pa.array(["site"] * num_docs, pa.string()),
        "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
    }
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    item_ids = pa.array(range(len(items)), pa.int64())
    benchmark = {"item_id": item_ids, "text": pa.array(items, pa.string())}
    pq.write_table(pa.table(benchmark), data_dir / "benchmark.parquet")
    return str(data_dir)


def collect_by_doc_id(df: DataFrame) -> list[dict]:
    """Collect rows as dicts sorted by ``doc_id``, nulls last."""
    return df.toArrow().sort_by("doc_id").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: object, num_words: int) -> str:
    """Generate ``num_words`` random words in ten-word sentences, with no phrase overlap between seeds."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )
    return " ".join(f"{word}." if i % 10 == 9 else word for i, word in enumerate(words))


def find_repeated_window_positions(
    sequences: list[list], window_size: int
) -> list[set[int]]:
    """Find, by brute force, the positions in each sequence covered by a previously seen window."""
    seen, covered = set(), []
    for sequence in sequences:
        covered.append(set())
        for start in range(len(sequence) - window_size + 1):
            window = tuple(sequence[start : start + window_size])
            if window in seen:
                covered[-1].update(range(start, start + window_size))
            seen.add(window)
    return covered
