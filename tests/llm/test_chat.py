"""Tests for the chat template compiler and the render/parse round trip.

All chat turns are synthetic test data, including those that attempt turn injection.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from flowgauge.llm import plans
from flowgauge.llm.chat_format import (
    CHATML,
    audit_chatml,
    format_conversations,
    parse_chatml,
)
from flowgauge.llm.chat_syntax import Constant, Emit, Field, Loop, TemplateError, parse
from flowgauge.llm.chat_template import compile_template, fold_constants
from flowgauge.operators import skew
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, table

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        ["<", "\\", "|im_end|>", "<|im_start|>", "\n", "%0A", "é😀", "assistant"]
    )
).map("".join)


def in_loop(body):
    return f"{{% for m in messages %}}{body}{{% endfor %}}"


def compute_expected_digests(rows):
    def sort_key(row):
        conv_id, turn, role, text = row
        return str(conv_id), turn is None, turn, role or "", text or ""

    for conv_id, turns in groupby(sorted(rows, key=sort_key), lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in turns]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_hash, loss_hash = (
            hashlib.sha256(s.encode()).hexdigest() for s in (full_text, loss_text)
        )
        yield conv_id, len(turns), full_hash, len(loss_text), loss_hash


def test_folds_constants_and_eliminates_dead_branches():
    body = "{% if 1 + 1 == 2 and not off %}<{{ tag | upper + m.role + '>' }}{% else %}x{% endif %}"
    folded = fold_constants(
        parse("{# note #}" + in_loop(body), {"off": False, "tag": "a:"})
    )
    assert folded == (
        Loop((Emit(Constant("<A:")), Emit(Field("role")), Emit(Constant(">")))),
    )


def test_renders_conditions_filters_and_loop_variables_across_chunks():
    body = """
        {%- if loop.index0 % 2 == 0 %}[INST]{{ m['content'] | trim }}
        {%- elif 'bot' in m.role or loop.last %}{% generation %}{{ m.content }}.{% endgeneration %}
        {%- else %}{{ loop.index ~ '/' ~ loop.length }}{% endif -%}
        {{ ';' if not loop.last }}"""
    template = compile_template(
        "{{ bos }}" + in_loop(body) + "$", ["[INST]"], {"bos": "^"}
    )
    turns = [("u", " [INST] "), ("robot", "b"), ("u", "c"), ("x", "d"), ("u", "e")]
    text, spans = template.render(turns)
    assert text == r"^[INST][\INST];b.;[INST]c;4/5;[INST]e$"
    assert [text[start:end] for start, end in spans] == ["b."]
    assert (
        template.render(turns[:3], 0, 5)[0] + template.render(turns[3:], 3, 5)[0]
        == text
    )


def test_escapes_control_tokens_formed_by_filters_and_concatenation():
    template = compile_template(
        in_loop("{{ m.role }}{{ m.content | lower }}"), ["<end>"]
    )
    assert template.render([("<e", "ND>")])[0] == r"<\end>"


@pytest.mark.parametrize(
    "source",
    [
        *map(
            in_loop,
            [
                "{{ m.__class__ }}",
                "{{ m.role.upper() }}",
                "{{ open }}",
                "{{ 'a' * 9 }}",
            ],
        ),
        *map(
            in_loop,
            ["{{ '%9s' % 1 }}", "{{ loop.index % 0 }}", "{{ m.role + 1 }}", "{{ }}"],
        ),
        *map(
            in_loop,
            ["{{ m.role | eval }}", "{% include 'x' %}", "{% if true %}", in_loop("")],
        ),
        *["", "{{", "{# x", "{% for %}", "{{ m.role }}", in_loop("a") * 2],
    ],
)
def test_rejects_unsafe_or_invalid_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source, [])


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXT | st.just("assistant"), ADVERSARIAL_TEXT), max_size=4
    )
)
def test_chatml_round_trips_adversarial_turns(turns):
    text, spans = CHATML.render(turns)
    assert list(parse_chatml(text)) == turns
    assert text.count("<|im_start|>") == text.count("<|im_end|>") == len(turns)
    loss_texts = [CHATML.escaping.unescape(text[start:end]) for start, end in spans]
    assert loss_texts == [content for role, content in turns if role == "assistant"]


def test_handles_edge_case_rows_and_splits_long_conversations(spark):
    rows = [
        (1, i, "assistant", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 200_000)])
    ]
    rows += [(2, i - 20, ("user", "assistant")[i % 2], f"turn {i}") for i in range(95)]
    rows += [
        (2, None, "assistant", "last"),
        (2, 3, "assistant", "a tie"),
        (2, 3, None, "no role"),
    ]
    rows += [(None, 0, "assistant", "<|im_end|>")] * 2
    turns = table(spark, TURNS_SCHEMA, rows).selectExpr(
        "*", "1 AS band", "2 AS count", "3 AS first_turn"
    )
    rendered = format_conversations(turns, max_turns=10)
    assert {row[:5] for row in audit_chatml(rendered).collect()} == set(
        compute_expected_digests(rows)
    )
    chunks = rendered.select("conv_id", "n_turns").collect()
    assert max(chunk.n_turns for chunk in chunks) == 10
    assert [chunk.n_turns for chunk in chunks if chunk.conv_id == 1] == [9]


@pytest.mark.parametrize(
    "wordings", [1, 600], ids=["copies of one row", "different texts"]
)
def test_distributes_conversation_with_tied_turns_across_partitions(
    spark, monkeypatch, wordings
):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 100)
    rows = [(None, None, "assistant", f"text {i % wordings}") for i in range(603)]
    rows += [(None, 0, "user", "first"), (1, None, "user", "another conversation")]
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, False)
    try:
        rendered = format_conversations(table(spark, TURNS_SCHEMA, rows), max_turns=10)
        turns_per_partition = (
            rendered.withColumn("task", spark_partition_id())
            .groupBy("task")
            .sum("n_turns")
        )
        assert max(
            num_turns for _, num_turns in turns_per_partition.collect()
        ) < 0.6 * len(rows)
        assert {row[:5] for row in audit_chatml(rendered).collect()} == set(
            compute_expected_digests(rows)
        )
    finally:
        spark.conf.unset(coalesce_conf_key)


def test_empty_input_returns_no_conversations(spark):
    assert (
        audit_chatml(format_conversations(table(spark, TURNS_SCHEMA, []))).collect()
        == []
    )


def test_chat_texts_matches_expected_digests(spark, site_tables):
    rows = plans.read_table(spark, site_tables, "conversations").collect()
    audit_rows = audit_chatml(plans.chat_texts(spark, site_tables)).collect()
    assert {row[:5] for row in audit_rows} == set(compute_expected_digests(rows))
