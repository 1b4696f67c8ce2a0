"""Test the named jobs against their reference SQL definitions."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
import pytest

from flowgauge.llm import definitions, plans
from tests.comparing import assert_tables_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, write_corpus

SQL_BY_PLAN = {
    plans.line_dedup: definitions.LINE_DEDUP_SQL,
    plans.quality_verdicts: definitions.QUALITY_VERDICTS_SQL,
    plans.benchmark_overlap: definitions.BENCHMARK_OVERLAP_SQL,
}


@pytest.fixture(scope="module")
def repetitive_tables(tmp_path_factory):
    """Write a corpus of documents that share duplicate lines in random order, plus edge-case texts."""
    rng = random.Random(0)
    shared_lines = [
        *(generate_prose(i, 25) for i in range(4)),
        "",
        " \t",
        "Page 1",
        "PAGE  22 ",
    ]
    doc_lines = [
        [generate_prose(f"own {i}", i), *rng.choices(shared_lines, k=i % 7)]
        for i in range(120)
    ]
    items = [shared_lines[0].upper(), "page 1", "two, words", *EDGE_CASE_TEXTS]
    data_dir = tmp_path_factory.mktemp("repetitive")
    return write_corpus(data_dir, [*map("\n".join, doc_lines), *EDGE_CASE_TEXTS], items)


@pytest.mark.parametrize("tables", ["site_tables", "repetitive_tables"])
@pytest.mark.parametrize("job", SQL_BY_PLAN)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_tables_equal(job(spark, data_dir), pa.table(conn.sql(SQL_BY_PLAN[job])))
