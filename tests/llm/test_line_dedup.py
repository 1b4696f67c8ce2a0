"""Tests for line deduplication against a brute-force sliding-window search."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from flowgauge.llm import plans
from flowgauge.llm.line_dedup import remove_repeated_lines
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


def find_repeated_line_positions(lines_by_doc, min_lines):
    repeated_by_doc = find_repeated_window_positions(lines_by_doc, min_lines)
    seen = set()
    for lines, repeated in zip(lines_by_doc, repeated_by_doc, strict=True):
        for width in range(1, min_lines):
            for start in range(len(lines) - width + 1):
                passage = "\n".join(lines[start : start + width])
                if passage in seen and len(split_words(passage)) >= 50:
                    repeated.update(range(start, start + width))
                seen.add(passage)
    return repeated_by_doc


def assert_matches_brute_force(rows, texts, min_lines):
    lines_by_doc = [text.split("\n") for text in texts]
    for row, lines, repeated in zip(
        rows,
        lines_by_doc,
        find_repeated_line_positions(lines_by_doc, min_lines),
        strict=True,
    ):
        assert (row["removed_lines"], row["n_removed"]) == (
            sorted(repeated),
            len(repeated),
        )
        assert row["text"] == "\n".join(
            line for i, line in enumerate(lines) if i not in repeated
        )


@pytest.mark.parametrize(
    ("min_lines", "gram_lines", "alphabet"), [(3, 2, "abcdefghij"), (6, 2, "abc")]
)
def test_matches_brute_force_when_all_fingerprints_are_hot_keys(
    spark, tiny_shards, min_lines, gram_lines, alphabet
):
    rng = random.Random(min_lines)
    texts = ["\n".join(rng.choices(alphabet, k=rng.randint(1, 25))) for _ in range(50)]
    texts.append("\n".join("z" * 20))
    result = remove_repeated_lines(
        make_documents_df(spark, texts), min_lines, gram_lines
    )
    assert_matches_brute_force(collect_by_doc_id(result), texts, min_lines)


def test_handles_blank_lines_edge_case_rows_and_long_text(spark):
    long_text = "\n".join(f"line {number}" for number in range(30_000))
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "own\n\n  a\r\n\nb\nc\t\n\nend"),
        (3, "a\nb\nother"),
        (4, f"{long_text}\n{long_text}"),
        *enumerate(EDGE_CASE_TEXTS, 10),
        (None, "a\nb\nc"),
    ]
    result = collect_by_doc_id(
        remove_repeated_lines(table(spark, DOCUMENTS_SCHEMA, rows))
    )
    expected = [
        "a\nb\nc",
        "a\nb\nc",
        "own\n\n\nend",
        "a\nb\nother",
        long_text,
        *EDGE_CASE_TEXTS,
        "",
    ]
    assert [row["text"] for row in result] == expected
    assert (result[2]["n_lines"], result[2]["removed_lines"]) == (5, [2, 3, 4, 5])


def test_removes_one_or_two_line_duplicates_of_at_least_fifty_words(spark, tiny_shards):
    long_line = generate_prose("one", 50)
    short_line = generate_prose("short", 49).replace(" ", " \t")
    repeated_line = generate_prose("twice", 70)
    first = generate_prose("first", 20)
    second = generate_prose("second", 30)
    short_second = generate_prose("lesser", 29)
    cases = {
        f"title\n{long_line}\na\n{first}\n{second}\nb": None,
        f"c\n {long_line}\r\nd": "c\nd",
        f"e\n{first}\n\n{second}\nf": "e\nf",
        f"title\n{long_line}\ng": "g",
        f"{repeated_line}\nh\n{repeated_line}": f"{repeated_line}\nh",
        f"{second}\n{first}": None,
        f"{short_line}\ni\n{first}\n{short_second}": None,
        f"{short_line}\nj\n{first}\n{short_second}": None,
        long_line: "",
        f"{first}\n{second}": "",
    }
    expected = [before if after is None else after for before, after in cases.items()]
    docs_df = make_documents_df(spark, cases)
    assert [
        row["text"] for row in collect_by_doc_id(remove_repeated_lines(docs_df))
    ] == expected
    stage_rows = collect_by_doc_id(corpus_pipeline.dedup_lines(spark, docs_df, ""))
    assert [row["text"] for row in stage_rows] == [text for text in expected if text]


def test_line_dedup_plan_matches_brute_force_on_corpus(spark, site_tables):
    texts = [
        row["text"]
        for row in collect_by_doc_id(plans.read_table(spark, site_tables, "documents"))
    ]
    assert_matches_brute_force(
        collect_by_doc_id(plans.line_dedup(spark, site_tables)), texts, 3
    )
