"""Shared pytest fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from flowgauge.session import build_session
from tests.awkward import everything_hot, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST; results must not depend on the session time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.driver.memory": "4g",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def site_tables() -> str:
    """Return the path to a realistic set of site tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    """Write small tables with ties, nulls, duplicates and boundary values, and return their directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def tiny_shards():
    """Lower the hot-key thresholds so small tables exercise the skew-handling code paths."""
    with everything_hot():
        yield
