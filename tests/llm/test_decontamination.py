"""Test the FM-index and benchmark decontamination against brute-force search."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowgauge.llm import plans
from flowgauge.llm.decontamination import decontaminate
from flowgauge.llm.fm_index import FMIndex, suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_by_doc_id,
    generate_prose,
    table,
)

ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def words_of(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(texts, items, ngram_size):
    """Yield each text's words, contaminated word positions and matching benchmark item IDs."""
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    lengths = set(map(len, ids_by_ngram))
    for words in map(words_of, texts):
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := ids_by_ngram.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield words, hit_positions, sorted(
            str(item_id) for item_id in matched_ids - {None}
        )


@settings(database=None, deadline=None)
@given(
    st.lists(st.sampled_from([1, 2, 3, 70_000]), min_size=1, max_size=150), st.data()
)
def test_fm_index_finds_all_occurrences(symbols, data):
    text = [*symbols, 0]
    expected_suffix_array = sorted(range(len(text)), key=lambda i: text[i:])
    assert suffix_array(np.array(text)).tolist() == expected_suffix_array
    pattern = data.draw(
        st.lists(st.sampled_from([*symbols, -1]), min_size=1, max_size=4)
    )
    index = FMIndex(np.array(symbols))
    _, start, end = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    positions = index.locate(np.arange(start.sum(), end.sum()))
    assert sorted(positions) == [
        i for i in range(len(text)) if text[i : i + len(pattern)] == pattern
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 70}])
def test_decontaminate_matches_brute_force_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(0)

    def make_text(num_words):
        return "".join(rng.choices(["a ", "B, ", "b\n", "é-", "É ", "7."], k=num_words))

    items = [
        (2, make_text(9)),
        (10, make_text(12)),
        (10, make_text(6)),
        (None, make_text(5)),
        (4, "two words"),
    ]
    items += [(5, items[0][1]), (6, None), (7, "?!"), (8, "never seen"), (9, "one two")]
    texts = [make_text(rng.randrange(80)) for _ in range(120)] + EDGE_CASE_TEXTS
    result = decontaminate(
        make_documents_df(spark, texts), table(spark, ITEMS_SCHEMA, items), 4, **sizes
    )
    rows = collect_by_doc_id(result)
    for row, text, (words, hit_positions, matched_ids) in zip(
        rows, texts, brute_force_contamination(texts, items, 4), strict=True
    ):
        assert (row["n_words"], row["n_hit"], row["items"]) == (
            len(words),
            len(hit_positions),
            matched_ids,
        )
        assert words_of(row["text"]) == [
            word for i, word in enumerate(words) if i not in hit_positions
        ]
        removed_words = [
            word
            for span in row["removed"]
            for word in words_of(text[span["start"] : span["end"]])
        ]
        assert removed_words == [words[i] for i in sorted(hit_positions)]
        assert row["contaminated"] == bool(hit_positions) == (row["text"] != text)


def test_handles_match_at_end_of_long_document_and_empty_benchmark(spark):
    item = generate_prose("item", 10)
    corpus = make_documents_df(
        spark, [f"{generate_prose(0, 700_000)} {item}", item.rpartition(" ")[0]]
    )
    for items, expected in (([(1, item)], [10, 0]), ([], [0, 0])):
        result = decontaminate(corpus, table(spark, ITEMS_SCHEMA, items)).select(
            "doc_id", "n_hit"
        )
        assert [row["n_hit"] for row in collect_by_doc_id(result)] == expected


def test_benchmark_overlap_matches_brute_force(spark, site_tables):
    texts = [
        row["text"]
        for row in collect_by_doc_id(plans.read_table(spark, site_tables, "documents"))
    ]
    expected = brute_force_contamination(
        texts, plans.read_table(spark, site_tables, "benchmark").collect(), 10
    )
    rows = collect_by_doc_id(plans.benchmark_overlap(spark, site_tables))
    for row, (words, hit_positions, matched_ids) in zip(rows, expected, strict=True):
        digest = hashlib.sha256(",".join(matched_ids).encode()).hexdigest()
        assert list(row.values())[1:] == [
            len(words),
            len(hit_positions),
            len(matched_ids),
            digest,
            bool(hit_positions),
        ]
