"""Named jobs over a directory of corpus tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from flowgauge.functions.rows import record
from flowgauge.llm.chat_format import format_conversations
from flowgauge.llm.decontamination import decontaminate
from flowgauge.llm.licenses import scan_licenses
from flowgauge.llm.line_dedup import remove_repeated_lines
from flowgauge.llm.packing import PackingRules, pack_documents
from flowgauge.llm.pii import redact_personal_data
from flowgauge.llm.pii_candidates import HIGH_CONFIDENCE_KINDS, KINDS
from flowgauge.llm.quality_classifier import fit_quality_model, score_quality
from flowgauge.llm.quality_rules import STATISTICS, apply_quality_rules
from flowgauge.llm.simhash import near_duplicate_groups
from flowgauge.llm.suffix_dedup import remove_repeated_passages
from flowgauge.storage import literal_path

TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_RULES = PackingRules(end_id=1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the packing tokenizer in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence."""
    return remove_repeated_passages(_read_texts(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of consecutive lines that span at least three lines or 50 words."""
    return remove_repeated_lines(_read_texts(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, boilerplate counts and quality filter result."""
    result_df = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return result_df.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII offsets in each document, without exposing the PII values.

    ``spans`` lists ``kind:start:end``, sorted by kind and start. The counts and ``base_sha256``
    cover the four model-independent kinds, so they can be compared across models.
    """
    high_confidence_spans = F.filter(
        "spans", lambda span: span.kind.isin(*HIGH_CONFIDENCE_KINDS)
    )

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    return redact_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, HIGH_CONFIDENCE_KINDS),
        sha2(_format_spans(high_confidence_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(_read_texts(spark, data_dir))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML, with a loss mask that selects the assistant's text."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    texts_df = _read_texts(spark, data_dir)
    return pack_documents(texts_df, tokenizer_file(tokenizer_dir), PACKING_RULES).drop(
        "ids"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding a ``held_out`` third of the labels from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    texts_df = _read_texts(spark, data_dir)
    model = fit_quality_model(
        texts_df, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored_df = score_quality(texts_df, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and how restrictive they are."""
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        "license_category",
        array_join("license_sentences", ",").alias("license_sentences"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlapping words and matched items."""
    overlap_df = decontaminate(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _format_spans(spans: Column) -> Column:
    def to_sortable_entry(span: Column) -> Column:
        label = concat_ws(":", span.kind, span.start, span.end)
        kind_index = array_position(lit(list(KINDS)), span.kind)
        return record(place=kind_index, start=span.start, label=label)

    return array_join(sort_array(transform(spans, to_sortable_entry))["label"], ",")
