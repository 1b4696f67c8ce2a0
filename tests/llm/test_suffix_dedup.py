"""Tests for passage deduplication against a brute-force sliding-window search."""

from __future__ import annotations

import random

import pytest

from flowgauge.llm import plans, suffix_dedup
from flowgauge.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_by_doc_id,
    find_repeated_window_positions,
    generate_prose,
    table,
    split_words,
)


def assert_matches_brute_force(rows, texts, min_words):
    expected = find_repeated_window_positions(
        [split_words(text) for text in texts], min_words
    )
    for row, text, repeated in zip(rows, texts, expected, strict=True):
        words, spans = split_words(text), row["removed"]
        assert {
            i for s in spans for i in range(s["first_word"], s["end_word"])
        } == repeated
        assert (row["n_words"], row["n_removed"]) == (len(words), len(repeated))
        assert split_words(row["text"]) == [
            w for i, w in enumerate(words) if i not in repeated
        ]
        assert repeated or row["text"] == text
        for span in spans:
            removed_words = split_words(text[span["start"] : span["end"]])
            assert removed_words == words[span["first_word"] : span["end_word"]]


@pytest.mark.parametrize(
    ("min_words", "seed_words", "block"), [(12, 4, 10_000), (11, 2, 40)]
)
def test_matches_brute_force_when_nearly_all_suffixes_share_a_seed(
    spark, monkeypatch, min_words, seed_words, block
):
    monkeypatch.setattr(suffix_dedup, "BLOCK_SUFFIXES", block)
    rng = random.Random(min_words)
    texts = [" ".join(rng.choices(["a", "é"], k=rng.randrange(60))) for _ in range(80)]
    texts += [*EDGE_CASE_TEXTS, "la " * 300]
    result = remove_repeated_passages(
        make_documents_df(spark, texts), min_words, seed_words
    )
    assert_matches_brute_force(collect_by_doc_id(result), texts, min_words)


def test_fifty_word_threshold_applies_to_passage_at_end_of_long_text(spark):
    passage = generate_prose("shared", 50).split()
    texts = [
        f"{generate_prose(0, 400_000)} {' '.join(passage)}",
        f"before {'\n'.join(passage)} after",
        " ".join(passage[1:]),
    ]
    rows = collect_by_doc_id(remove_repeated_passages(make_documents_df(spark, texts)))
    assert [row["n_removed"] for row in rows] == [0, 50, 0]
    assert rows[1]["text"] == "before  after"


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_prose(1, 60)
    other_text = generate_prose(2, 60)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (7, f"{other_text} x"),
        (7, f"{other_text} y"),
    ]
    result = collect_by_doc_id(
        remove_repeated_passages(table(spark, DOCUMENTS_SCHEMA, rows))
    )
    removed_counts = [row["n_removed"] for row in result]
    assert (removed_counts[:2], sorted(removed_counts[2:4]), removed_counts[4]) == (
        [0, 0],
        [0, 60],
        60,
    )


def test_returns_result_for_every_copy_of_heavily_duplicated_row(spark, tiny_shards):
    text = generate_prose(1, 60)
    rows = (
        [(5, text)] * 30 + [(5, generate_prose(2, 60))] + [(None, f"{text} more")] * 30
    )
    result = collect_by_doc_id(
        remove_repeated_passages(table(spark, DOCUMENTS_SCHEMA, rows))
    )
    assert [row["n_removed"] for row in result] == [0] * 31 + [60] * 30


def test_passage_dedup_plan_matches_brute_force_on_corpus(spark, site_tables):
    texts = [
        row["text"]
        for row in collect_by_doc_id(plans.read_table(spark, site_tables, "documents"))
    ]
    assert_matches_brute_force(
        collect_by_doc_id(plans.passage_dedup(spark, site_tables)), texts, 50
    )
