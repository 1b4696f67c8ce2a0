"""Tests for the k-NN quality classifier: scores against a NumPy reference, held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from flowgauge.llm import plans
from flowgauge.llm.quality_classifier import fit_quality_model, score_quality
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_by_doc_id,
    generate_prose,
    table,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def make_low_quality_text(seed):
    return "!! ".join(generate_prose(seed, 80).upper().split())


def test_scores_match_weighted_nearest_neighbor_vote(spark):
    docs_df = make_documents_df(
        spark,
        [
            generate_prose(i, 20 + i) if i % 2 else make_low_quality_text(i)
            for i in range(40)
        ],
    )
    labels_df = table(spark, LABELS_SCHEMA, [(i, int(i % 3 == 0)) for i in range(40)])
    model = fit_quality_model(docs_df, labels_df)
    expected = []
    for similarities in model.vectors @ model.vectors.T:
        nearest = np.argsort(similarities)[-5:]
        expected.append(
            np.average(model.labels[nearest], weights=similarities[nearest])
        )
    scores = [
        row["score"]
        for row in collect_by_doc_id(score_quality(docs_df, model, neighbours=5))
    ]
    assert sorted(scores) == pytest.approx(sorted(expected), abs=1e-3)
    assert len(fit_quality_model(docs_df, labels_df, max_examples=7).labels) == 7


def test_handles_edge_case_labels_and_texts(spark):
    rows = [
        (0, generate_prose(0, 80)),
        (0, generate_prose(0, 80)),
        (1, make_low_quality_text(1)),
        (2, generate_prose(2, 80)),
        (3, ""),
    ]
    rows += [(4, make_low_quality_text(4)), (None, make_low_quality_text(5))]
    labels = [(0, 1), (1, 0), (2, 1), (2, 1), (3, 0), (4, None), (None, 0), (99, 0)]
    model = fit_quality_model(
        table(spark, DOCUMENTS_SCHEMA, rows), table(spark, LABELS_SCHEMA, labels)
    )
    assert sorted(model.labels) == [0, 1, 1]

    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(7, 400_000),
        make_low_quality_text(8),
        generate_prose(9, 70),
        generate_prose(9, 70),
    ]
    scored = collect_by_doc_id(
        score_quality(make_documents_df(spark, texts), model, neighbours=1)
    )
    assert [row["score"] for row in scored[:3]] == pytest.approx([2 / 3] * 3)
    assert [row["predicted"] for row in scored[-4:]] == [1, 0, 1, 1]
    assert all(0 <= row["score"] <= 1 for row in scored)


def test_tied_neighbors_all_vote_and_empty_model_scores_one_half(spark):
    duplicates_df = make_documents_df(spark, [generate_prose(0, 50)] * 4)
    for labels, expected in (
        ([(0, 1), (1, 0), (2, 0), (3, 0)], (0.25, 0)),
        ([], (0.5, 1)),
    ):
        model = fit_quality_model(duplicates_df, table(spark, LABELS_SCHEMA, labels))
        for row in score_quality(duplicates_df, model, neighbours=1).collect():
            assert (row.score, row.predicted) == pytest.approx(expected)


def test_held_out_accuracy_on_corpus(spark, site_tables):
    label_rows = collect_by_doc_id(plans.read_table(spark, site_tables, "labels"))
    labels = {row["doc_id"]: row["quality"] for row in label_rows}
    rows = collect_by_doc_id(plans.quality_scores(spark, site_tables))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert (
            sum(row["predicted"] == label for row in held_out_rows)
            >= 0.9 * len(held_out_rows)
            > 0
        )
