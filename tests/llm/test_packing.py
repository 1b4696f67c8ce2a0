"""Tests for packing: cut points against a quadratic search, token IDs against the tokenizer."""

from __future__ import annotations

import os
import random
import zlib
from itertools import accumulate, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flowgauge.llm import plans, tokenizing
from flowgauge.llm.packing import (
    PackingRules,
    assemble_sequences,
    choose_cuts,
    pack_documents,
)
from flowgauge.llm.tokenizing import Encoder
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_by_doc_id,
    generate_prose,
    table,
)


def encode_texts(texts, path=None):
    tokenizer = Tokenizer.from_file(path or plans.tokenizer_file())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def collect_in_sequence_order(pieces_df):
    return sorted(
        pieces_df.toArrow().to_pylist(), key=lambda p: (p["sequence_id"], p["offset"])
    )


def assert_preserves_token_order(pieces, rows, sequence_length):
    remaining = iter(pieces)
    for (doc_id, _), token_ids in zip(
        rows, encode_texts(text for _, text in rows), strict=True
    ):
        token_ids = np.array([*token_ids, 1], "<u4")
        position = 0
        while position < len(token_ids):
            piece = next(remaining)
            assert (piece["doc_id"], piece["start"]) == (doc_id, position)
            assert piece["doc_tokens"] == len(token_ids)
            assert piece["ids_crc32"] == zlib.crc32(
                token_ids[position : position + piece["length"]]
            )
            position += piece["length"]
        assert position == len(token_ids)
    assert next(remaining, None) is None
    for _, sequence_pieces in groupby(pieces, lambda piece: piece["sequence_id"]):
        offsets, lengths = zip(
            *((piece["offset"], piece["length"]) for piece in sequence_pieces),
            strict=True,
        )
        assert (
            offsets == (0, *accumulate(lengths[:-1]))
            and sum(lengths) <= sequence_length
        )


@pytest.mark.parametrize("seed", range(20))
def test_choose_cuts_minimizes_cost(seed):
    rng, length = random.Random(seed), 20
    positions = list(
        accumulate((rng.randint(1, 1 + seed) for _ in range(60)), initial=0)
    )
    penalty = {position: rng.choice([0, 3, 11]) for position in positions}

    def cost(begin, end):
        return (
            length - (end - begin) + penalty[end]
            if end - begin <= length
            else float("inf")
        )

    min_cost = {0: 0}
    for end in positions[1:]:
        min_cost[end] = min(
            prefix_cost + cost(begin, end) for begin, prefix_cost in min_cost.items()
        )
    cuts = choose_cuts(positions, list(penalty.values()), length)
    assert (cuts[0], cuts[-1]) == (0, positions[-1])
    assert sum(cost(*window) for window in pairwise(cuts)) == min_cost[positions[-1]]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 1000)
    rng = random.Random(0)
    parts = [*" \n\t.,!?'\"#<7ßÿΣİJ̌́ 　\x1c😀語", "'s", "Word", "ÉLAN", "re", " "]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    path = Path(os.environ["TOKENIZER_DIR"], name)
    encoder = Encoder(path.read_text())
    for _ in range(3):
        texts = ["".join(rng.choices(parts, k=15)) for _ in range(300)]
        texts += [*EDGE_CASE_TEXTS, generate_prose(0, 999)]
        tokens = encoder.encode(pa.array(texts))
        actual = [
            tokens.ids[begin:end].tolist() for begin, end in pairwise(tokens.bounds)
        ]
        assert actual == encode_texts(texts, str(path))


def test_cuts_prefer_document_then_sentence_boundaries(spark):
    texts = [
        "a b c. d e",
        "f. g h i",
        "a b c d e. f g h i j\nk l m",
        "a b c d e f g h i j k",
    ]
    rules = PackingRules(end_id=1, sequence_length=10)
    packed_df = pack_documents(
        make_documents_df(spark, texts), plans.tokenizer_file(), rules
    )
    pieces = collect_in_sequence_order(packed_df)
    assert [(p["doc_id"], p["length"]) for p in pieces[:4]] == [
        (0, 7),
        (1, 6),
        (2, 6),
        (2, 9),
    ]
    assert [piece["doc_id"] for piece in pieces[4:]] == [3, 3]
    sequences = assemble_sequences(packed_df, rules).orderBy("sequence_id").collect()
    assert sequences[0].ids == [*encode_texts(texts[:1])[0], 1, 0, 0, 0]
    assert all(
        len(s.ids) == (s.length if s.length in (2, 4, 8) else 10) for s in sequences
    )


def test_packs_edge_case_rows_across_shards_regardless_of_partitioning(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 30_000),
        "word " * 500,
        *(generate_prose(i, i) for i in range(150)),
    ]
    rows = [(-3, "twin"), (-3, "twin"), *((i**5, text) for i, text in enumerate(texts))]
    rows.append((None, "no id"))
    docs_df = table(spark, DOCUMENTS_SCHEMA, rows[::-1])
    rules = PackingRules(1, 128)
    pieces, repartitioned_pieces = (
        collect_in_sequence_order(
            pack_documents(input_df, plans.tokenizer_file(), rules, shard_bytes=4000)
        )
        for input_df in (docs_df, docs_df.repartition(3))
    )
    assert_preserves_token_order(pieces, rows, 128)
    assert pieces == repartitioned_pieces
    assert len({piece["sequence_id"] >> 32 for piece in pieces}) > 5


def test_heavily_duplicated_row_spans_shards_in_order(spark, tiny_shards):
    rows = [
        (1, "first"),
        *[(2, generate_prose(0, 20))] * 600,
        (3, "next"),
        *[(None, None)] * 10,
    ]
    packed_df = pack_documents(
        table(spark, DOCUMENTS_SCHEMA, rows),
        plans.tokenizer_file(),
        plans.PACKING_RULES,
        shard_bytes=8000,
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    assert [piece.doc_id for piece in pieces if piece.start == 0] == [
        row[0] for row in rows
    ]
    assert sum(p.length for p in pieces) == sum(
        p.doc_tokens for p in pieces if p.start == 0
    )
    assert len({piece.sequence_id >> 32 for piece in pieces if piece.doc_id == 2}) > 5


def test_packed_pieces_plan_preserves_tokens_and_fills_sequences(spark, site_tables):
    corpus = collect_by_doc_id(plans.read_table(spark, site_tables, "documents"))
    pieces = collect_in_sequence_order(plans.packed_pieces(spark, site_tables))
    rows = [(row["doc_id"], row["text"]) for row in corpus]
    assert_preserves_token_order(pieces, rows, 2048)
    capacity = 2048 * len({piece["sequence_id"] for piece in pieces})
    assert sum(piece["length"] for piece in pieces) > 0.97 * capacity
