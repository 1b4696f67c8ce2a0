"""Contract tests for all document operators and pipeline stages on edge-case input tables."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from flowgauge.llm import plans
from flowgauge.llm.decontamination import decontaminate
from flowgauge.llm.licenses import scan_licenses
from flowgauge.llm.line_dedup import remove_repeated_lines
from flowgauge.llm.packing import pack_documents
from flowgauge.llm.pii import redact_personal_data
from flowgauge.llm.quality_classifier import fit_quality_model, score_quality
from flowgauge.llm.quality_rules import apply_quality_rules
from flowgauge.llm.simhash import near_duplicate_groups
from flowgauge.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_prose, table

PAGES_SCHEMA = DOCUMENTS_SCHEMA.append(pa.field("source", pa.string()))
ROWS = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
ROWS += [
    (None, None, None),
    (None, generate_prose(0, 60), "a"),
    *[(0, generate_prose(1, 60), "a")] * 2,
]

INTERNAL_COLUMN_NAMES = [
    "id",
    "DIGEST",
    "host",
    "position",
    "found",
    "cut",
    "size",
    "a.b`c",
    "other_4",
]
OUTPUT_COLUMN_NAMES = [
    "n_words",
    "n_removed",
    "kept",
    "Spans",
    "score",
    "licenses",
    "contaminated",
]


def classify(documents):
    labels_df = documents.select("doc_id", lit(1).alias("quality"))
    return score_quality(documents, fit_quality_model(documents, labels_df))


def search_for_one(documents):
    benchmark_df = documents.sparkSession.sql(
        "SELECT 1 AS item_id, 'one' AS text, 2 AS items"
    )
    return decontaminate(documents, benchmark_df)


def pack(documents):
    return pack_documents(
        documents, plans.tokenizer_file(), plans.PACKING_RULES
    ).filter("start = 0")


NATIVE_OPERATORS = [
    remove_repeated_lines,
    apply_quality_rules,
    redact_personal_data,
    scan_licenses,
]
ANNOTATING_OPERATORS = [
    *NATIVE_OPERATORS,
    remove_repeated_passages,
    classify,
    search_for_one,
]
OPERATORS = [*ANNOTATING_OPERATORS, near_duplicate_groups, pack]


def with_conflicting_columns(df):
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
        ),
    )


@pytest.mark.parametrize("operator", OPERATORS)
def test_preserves_edge_case_rows_and_passes_through_extra_columns(spark, operator):
    result = operator(with_conflicting_columns(table(spark, PAGES_SCHEMA, ROWS)))
    rows = result.collect()
    assert sorted(str(row.doc_id) for row in rows) == sorted(
        str(row[0]) for row in ROWS
    )
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    if operator in ANNOTATING_OPERATORS:
        assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"mine"}
    if operator in NATIVE_OPERATORS:
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "InArrow" not in plan


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None)]], ids=["no rows", "only nulls"]
)
@pytest.mark.parametrize("operator", OPERATORS)
def test_handles_empty_and_all_null_tables(spark, operator, rows):
    assert len(operator(table(spark, PAGES_SCHEMA, rows)).collect()) == len(rows)


@pytest.mark.parametrize(("stage", "kept"), [(0, 3), (1, 12), (2, 8), (3, 12)])
def test_stages_preserve_input_columns(spark, site_tables, stage, kept):
    docs_df = with_conflicting_columns(table(spark, PAGES_SCHEMA, ROWS))
    result = corpus_pipeline.STAGES[stage][1](spark, docs_df, site_tables)
    rows = result.collect()
    assert (result.dtypes, len(rows)) == (docs_df.dtypes, kept)
    assert {
        row[name]
        for row in rows
        for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    } == {"mine"}
