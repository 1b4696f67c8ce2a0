"""Redacting personal data with candidate generators and boosted trees, in built-in functions only.

Generation, scoring and redaction all happen within a document's own row, so the job is one scan
without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    concat,
    concat_ws,
    format_string,
    greatest,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from flowgauge.functions.rows import pushdown_barrier, let, record
from flowgauge.llm.corpus import Corpus
from flowgauge.llm.expressions import index_range, null_to_empty, running
from flowgauge.llm.pii_candidates import (
    HIGH_CONFIDENCE_KINDS,
    find_candidates,
    find_high_confidence_spans,
)
from flowgauge.llm.pii_model import SpanModel, default_model


def redact_personal_data(
    documents: DataFrame, model: SpanModel | None = None
) -> DataFrame:
    """Replace personal data in ``text`` by tags such as ``[EMAIL]``, and add its ``spans``.

    A span has a ``kind``, a ``score``, and ``start`` and ``end`` in code points of the original
    text, the end excluded. Spans are ordered by start, longer ones first. Well-formed emails, IPv4
    addresses, card numbers and international phone numbers are always taken, with score 1. The
    model adds disguised emails, IPv6 addresses, IBANs, other cards and phones, national ids,
    birth dates and secrets (passwords, tokens and private keys), unless they lie inside another
    span; of two equal ones the higher score stays. Overlapping spans share one tag.

    Every row is judged on its own whole text, whatever its id. Null and empty texts have no spans
    and are unchanged. For other columns and empty tables see :mod:`flowgauge.llm.corpus`.
    """
    model = model or default_model(documents.sparkSession)
    corpus = Corpus.of(documents)

    def scored(span: Column, score: Column | float) -> Column:
        return record(kind=span.kind, start=span.start, end=span.end, score=score)

    certain = transform(
        find_high_confidence_spans(null_to_empty("text")),
        lambda span: scored(span, 1.0),
    )
    accepted = F.filter(
        zip_with("candidates", model.scores("candidates.features"), scored),
        lambda span: model.accepts(span.kind, span.score),
    )
    rows = corpus.rows.withColumn(
        "candidates", pushdown_barrier(find_candidates(null_to_empty("text")))
    )
    rows = rows.withColumn(
        "spans", pushdown_barrier(_drop_nested_spans(concat(certain, accepted)))
    )
    return corpus.finish(
        rows, text=_redact_spans(col("text"), col("spans")), spans="spans"
    )


def _drop_nested_spans(spans: Column) -> Column:
    def ranked(span: Column) -> Column:
        proposed = ~span.kind.isin(*HIGH_CONFIDENCE_KINDS)
        order = struct(span.start, -span.end, proposed, -span.score)
        return record(order=order, span=span)

    def outermost(ordered: Column, reached: Column) -> Column:
        return F.filter(
            ordered,
            lambda span, at: span.kind.isin(*HIGH_CONFIDENCE_KINDS)
            | (span.end > reached[at]),
        )

    return let(
        sort_array(transform(spans, ranked))["span"],
        lambda ordered: let(
            _running_max_end(ordered), lambda reached: outermost(ordered, reached)
        ),
    )


def _running_max_end(ordered: Column) -> Column:
    """How far the spans before each one reach, followed by how far all of them do."""
    return array_prepend(running(ordered["end"], greatest), 0)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Works on an array of characters, because each substring of a text costs its whole offset."""

    def rebuild(parts: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            kept = transform(
                index_range(end - start), lambda step: parts.characters[start + step]
            )
            return concat_ws("", kept)

        def up_to_tag(span: Column, at: Column) -> Column:
            tag = format_string("[%s]", upper(span.kind))
            done = parts.reached[at]
            return when(span.start >= done, concat(between(done, span.start), tag))

        rest = between(parts.reached[size(spans)], size(parts.characters))
        return concat_ws("", transform(spans, up_to_tag), rest)

    rebuilt = let(
        record(characters=split(text, ""), reached=_running_max_end(spans)), rebuild
    )
    return when(size(spans) == 0, text).otherwise(rebuilt)
