"""Tests for text statistics against a pure-Python reference, and for boilerplate thresholds."""

from __future__ import annotations

import re
from collections import Counter

import duckdb
import pyarrow as pa

from flowgauge.llm import definitions, plans
from flowgauge.llm.quality_rules import STATISTICS, QualityLimits, apply_quality_rules
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_prose,
    table,
    split_words,
    write_corpus,
)

PAGES_SCHEMA = DOCUMENTS_SCHEMA.append(pa.field("source", pa.string()))


def compute_expected_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def assert_statistics_match(rows, texts):
    for row, text in zip(rows, texts, strict=True):
        expected = compute_expected_statistics(text)
        assert tuple(row[name] for name in STATISTICS) == expected
        assert row["base_failed"] == (expected[0] < 50 or 2 * expected[4] > expected[0])
        assert not (row["base_failed"] and row["kept"])


def test_statistics_for_edge_case_long_and_borderline_texts(spark):
    half_repeated = (
        f"{generate_prose(1, 15)} {generate_prose(2, 30)} {generate_prose(1, 15)}"
    )
    texts = [
        generate_prose(3, 49),
        generate_prose(4, 50),
        half_repeated,
        half_repeated.replace(generate_prose(2, 1), "", 1),
    ]
    texts += [generate_prose(5, 100_000), "a|b\n \n \na|b\na|b \n<#>", *EDGE_CASE_TEXTS]
    pages_df = table(
        spark, PAGES_SCHEMA, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
    rows = collect_by_doc_id(apply_quality_rules(pages_df))
    assert_statistics_match(rows, texts)
    assert [row["kept"] for row in rows[:5]] == [False, True, True, False, True]
    assert [row["text"] for row in rows] == texts


def test_removes_boilerplate_per_host_and_rejects_documents_with_too_little_content(
    spark, tiny_shards
):
    banner = generate_prose("banner", 60)
    rows = [
        (i, f"{generate_prose(i, 53 - i)}\nPage  {i} of 99".upper(), None)
        for i in range(5)
    ]
    rows += [
        (i, f"{generate_prose(i, 60)}\npage {i} of 9\npage 1 of 9", "four")
        for i in range(10, 14)
    ]
    rows += [
        (i, f"{banner}\n{generate_prose(i, 38 + i)}", "banner") for i in range(20, 25)
    ]
    rows += [(i, generate_prose("copied", 60), "mirror") for i in range(30, 40)]
    rows += [
        (i, generate_prose(i, 60) + "\nrare" * (i < 105), "large")
        for i in range(100, 150)
    ]
    rows += [rows[0], (None, rows[5][1], "four")]
    quality_df = apply_quality_rules(
        table(spark, PAGES_SCHEMA, rows), limits=QualityLimits(4, 10)
    )
    result = collect_by_doc_id(quality_df)
    rows_by_id = {row["doc_id"]: row for row in result}
    assert result[0] == result[1] and len(result) == len(rows)
    cleaned_ids = {
        doc_id for doc_id, row in rows_by_id.items() if row["n_removed_lines"]
    }
    assert cleaned_ids == {*range(5), *range(20, 25)}
    assert {doc_id for doc_id, row in rows_by_id.items() if not row["kept"]} == {
        4,
        20,
        21,
    }
    assert (rows_by_id[3]["text"], rows_by_id[3]["n_removed_words"]) == (
        generate_prose(3, 50).upper(),
        4,
    )


def test_removes_line_above_max_page_count_regardless_of_page_fraction(spark, tmp_path):
    footers = ["\nover the ceiling"] * 201 + ["\nat the ceiling"] * 200 + [""] * 40_000
    corpus_dir = write_corpus(
        tmp_path, [f"{i}{footer}" for i, footer in enumerate(footers)], []
    )
    # All numbers normalize to the same value, so the first line of every page is also removed.
    expected = [2] * 201 + [1] * 40_200
    rows = collect_by_doc_id(plans.quality_verdicts(spark, corpus_dir))
    assert [row["n_removed_lines"] for row in rows] == expected
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
        sql_result = pa.table(conn.sql(definitions.QUALITY_VERDICTS_SQL)).sort_by(
            "doc_id"
        )
    assert sql_result["n_removed_lines"].to_pylist() == expected


def test_quality_verdicts_plan_matches_reference_on_corpus(spark, site_tables):
    texts = [
        row["text"]
        for row in collect_by_doc_id(plans.read_table(spark, site_tables, "documents"))
    ]
    rows = collect_by_doc_id(plans.quality_verdicts(spark, site_tables))
    assert_statistics_match(rows, texts)
    assert any(row["n_removed_lines"] for row in rows)
    assert sum(row["kept"] for row in rows) > 0.99 * sum(
        not row["base_failed"] for row in rows
    )
