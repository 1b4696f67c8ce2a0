"""Render tables of conversation turns as training text with a loss mask."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flowgauge.functions.numbers import div
from flowgauge.llm.chat_template import ChatTemplate, compile_template
from flowgauge.llm.corpus import Corpus, add_copy_index
from flowgauge.llm.expressions import null_to_empty
from flowgauge.operators import skew
from flowgauge.storage import write_table

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

CHATML = compile_template(
    r"""
    {%- for message in messages -%}
      {{ turn_start ~ message.role | oneline ~ '\n' }}
      {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content }}{% endgeneration %}
      {%- else -%}
        {{ message.content }}
      {%- endif -%}
      {{ turn_end ~ '\n' }}
    {%- endfor -%}
    """,
    control_strings=(TURN_START, TURN_END, "<|endoftext|>"),
    constants={"turn_start": TURN_START, "turn_end": TURN_END},
)

_RENDERED_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("conv_id", "first_turn", "n_turns", "conv_turns"), pa.int64()),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_ROWS_PER_BATCH = 256

# Partition key for a contiguous range of a conversation's turns, rendered by a single task.
_SECTION_KEY = ("conv_id", "band", "section")


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML, max_turns: int = 1024
) -> DataFrame:
    """Render conversations from integer ``conv_id`` and ``turn``, plus ``role`` and ``text``.

    Other columns are ignored. Returns ``conv_id``, the rendered ``text`` and its ``loss_spans`` as
    code point offsets. A conversation of up to ``max_turns`` turns produces one row. A longer one
    is partitioned by turn number and produces several rows whose texts concatenate to the full
    conversation: each holds ``n_turns`` of the ``conv_turns`` turns, starting at ``first_turn``.
    Large groups of turns with duplicate turn numbers are also split, at boundaries that may vary
    between runs.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and text is never truncated. Rows with
    a null ``conv_id`` form one conversation. Empty input produces no rows.
    """
    normalized = Corpus.of(
        turns, conv_id="conv_id", turn="turn", role="role"
    ).rows.select(
        col("conv_id").cast("bigint"),
        col("turn").cast("bigint"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    banded = _split_oversized_bands(_assign_bands(normalized, max_turns))

    def render_partition(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, *_), section in groupby(sorted_rows, lambda row: row[:3]):
            *_, first_turn, conv_turns = next(section)
            for chunk in batched((row[3:5] for row in section), max_turns):
                rendered = template.render(chunk, first_turn, conv_turns)
                yield conv_id, first_turn, len(chunk), conv_turns, *rendered
                first_turn += len(chunk)

    header_first = isnull("conv_turns")
    return (
        banded.unionByName(_section_offsets(banded), allowMissingColumns=True)
        .repartition(*_SECTION_KEY)
        .sortWithinPartitions(*_SECTION_KEY, header_first, *_turn_order())
        .select(*_SECTION_KEY, "role", "text", "first_turn", "conv_turns")
        .transform(_map_rows, render_partition, _RENDERED_SCHEMA)
    )


def audit_chatml(rendered: DataFrame) -> DataFrame:
    """Parse rendered ``CHATML`` text and compute checksums for validation against the source.

    Returns one row per ``conv_id``: ``n_turns``, ``turns_sha256`` over each newline-terminated role
    and text, ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans, and
    ``formatted_chars``. Only conversations that span multiple rows are shuffled; they are hashed
    incrementally.
    """

    def audit_partition(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, chunks in groupby(sorted_rows, lambda row: row[0]):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, loss_spans in chunks:
                formatted_chars += len(text)
                for role, content in parse_chatml(text):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                for span in loss_spans:
                    loss_text = CHATML.escaping.unescape(
                        text[span["start"] : span["end"]]
                    )
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    def run_audit(df: DataFrame) -> DataFrame:
        return _map_rows(
            df.select("conv_id", "text", "loss_spans"), audit_partition, _AUDIT_SCHEMA
        )

    is_single_row = col("n_turns") == col("conv_turns")
    multi_row = rendered.where(~is_single_row).repartition("conv_id")
    sorted_chunks = multi_row.sortWithinPartitions("conv_id", "first_turn")
    return run_audit(rendered.where(is_single_row)).union(run_audit(sorted_chunks))


def parse_chatml(text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and content of each turn in text rendered with ``CHATML``."""
    for turn in text.split(TURN_START)[1:]:
        role, _, content = turn.removesuffix(f"{TURN_END}\n").partition("\n")
        yield unquote(CHATML.escaping.unescape(role)), CHATML.escaping.unescape(content)


def _turn_order() -> tuple[Column | str, ...]:
    return asc_nulls_last("turn"), "role", "text"


def _assign_bands(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add ``band``: a turn number bucket for the longest conversations, and 0 for all others."""
    longest_convs = (
        turns.groupBy(col("conv_id").alias("long_id"))
        .count()
        .where(col("count") > max_turns)
        .orderBy(desc("count"), "long_id")
        .limit(skew.MAX_HOT_KEYS)
    )
    band = when(isnull("count"), 0).otherwise(div("turn", max_turns)).alias("band")
    joined = turns.join(
        broadcast(longest_convs), col("conv_id").eqNullSafe(col("long_id")), "left"
    )
    return joined.select(*turns.columns, band)


def _split_oversized_bands(banded: DataFrame) -> DataFrame:
    """Add ``section``: a range partition id in bands skewed by tied turn numbers, otherwise 0."""
    band_key = struct("conv_id", "band")
    hot_bands = skew.find_hot_keys(banded, ["conv_id", "band"]).select(
        band_key.alias("crowded")
    )
    unsplit = banded.withColumn("section", lit(0))
    if hot_bands.isEmpty():
        return unsplit
    hot_bands = broadcast(write_table(hot_bands))
    is_hot_band = band_key == col("crowded")
    # Range boundaries are sampled, so materialize once to give every reader the same sections.
    split_rows = write_table(
        add_copy_index(banded.join(hot_bands, is_hot_band, "left_semi"))
        .repartitionByRange("conv_id", *_turn_order(), "copy")
        .select(*banded.columns, spark_partition_id().alias("section"))
    )
    return unsplit.join(hot_bands, is_hot_band, "left_anti").union(split_rows)


def _section_offsets(banded: DataFrame) -> DataFrame:
    """Return each section's starting turn offset and its conversation's total turn count."""
    running_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("band"), "section"
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        banded.groupBy(*_SECTION_KEY)
        .count()
        .select(
            *_SECTION_KEY,
            (F.sum("count").over(running_window) - col("count")).alias("first_turn"),
            F.sum("count").over(full_window).alias("conv_turns"),
        )
    )


def _map_rows(
    frame: DataFrame,
    convert: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition's rows through ``convert``, reading and writing Arrow batches."""

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for output_rows in batched(convert(rows), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*output_rows, strict=True)), schema=schema)

    return frame.mapInArrow(convert_batches, from_arrow_schema(schema))
