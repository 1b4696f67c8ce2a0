"""End-to-end ingestion tests on real files, covering every sink and worst-case failure timing."""

from __future__ import annotations

import os
import subprocess
import sys
from dataclasses import replace
from textwrap import dedent
from zipfile import ZipFile

import pytest
from pyspark.sql.functions import udf

from flowgauge import (
    Ledger,
    cli,
)
from flowgauge.functions.rows import pushdown_barrier
from flowgauge.plans.ledger import ledger_append
from flowgauge.sources.logs import iter_filenames
from flowgauge.storage import create_filename_df
from tests.awkward import LOG_NAMES
from tests.building import INNER, log_line, table, write_logs
from tests.comparing import to_sorted_rows

EDGE_CASE_FILENAMES = [
    "nfcapd.1",
    "nfcapd.2",
    "nfcapd.007 (1).txt",
    "nfcapd it's #1+[5%41]*",
    "nfcapd",
]
EDGE_CASE_FILENAMES += ["nfcapd.21:00", "nfcapd.21:05"]


class FailingLedger(Ledger):
    """Ledger that simulates a failure after rows are written but before they are committed."""

    def record(self, filenames, elapsed_s):
        raise RuntimeError("stopped before the commit")


def make_log_lines(*byte_counts: int) -> list[str]:
    return [log_line(counts=f"1 {byte_count} 1") for byte_count in byte_counts]


def sent_bytes(sink) -> list[tuple]:
    return to_sorted_rows(
        sink.read().filter(f"keyIp = '{INNER}'").select("filename", "fBytes")
    )


def with_read_counter(files_df, read_counter):
    count_reads_udf = udf(lambda filename: read_counter.add(1) or filename)
    return files_df.select(
        pushdown_barrier(count_reads_udf("filename")).alias("filename")
    )


@pytest.fixture
def logs(tmp_path):
    log_dir = tmp_path / "flow [logs]"
    log_dir.mkdir()
    return log_dir


@pytest.fixture
def vendor_jar(spark, tmp_path) -> str:
    """Build a JAR containing a fake vendor JDBC driver backed by an embedded Derby database."""
    source = """public class VendorJdbc extends org.apache.derby.iapi.jdbc.AutoloadedDriver {
        public boolean acceptsURL(String url) { return url.startsWith("jdbc:derby-vendor:"); }
        public java.sql.Connection connect(String url, java.util.Properties login)
                throws java.sql.SQLException {
            return acceptsURL(url) ? super.connect(url.replace("-vendor", ""), login) : null;
        }
    }"""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(source)
    with ZipFile(tmp_path / "vendor.jar", "w") as jar:
        jar.writestr("VendorJdbc.class", compiler.getBytecodes()["VendorJdbc"])
    return str(tmp_path / "vendor.jar")


def test_cli_loads_jdbc_driver_from_submitted_jar(vendor_jar, logs, tmp_path):
    url = f"jdbc:derby-vendor:{tmp_path}/derby;create=true"
    ingest_args = [
        "ingest",
        write_logs(logs, {"nfcapd.1": make_log_lines(7)}),
        url,
        f"{tmp_path}/state",
    ]
    ingest_args += [
        "--sink",
        "database",
        "--table",
        "features",
        "--driver",
        "VendorJdbc",
    ]
    script = f"""
        from flowgauge import Connection, DatabaseTable, cli
        from flowgauge.session import build_session

        spark = build_session({{"spark.master": "local[2]", "spark.jars": {vendor_jar!r}}})
        table = DatabaseTable(spark, Connection({url!r}, {{"driver": "VendorJdbc"}}), "features")
        table.create()
        cli.main({ingest_args!r})
        assert sorted(row.fBytes for row in table.read().collect()) == [0, 7]
    """
    # JARs are submitted at JVM startup, so this must run in a subprocess.
    env = os.environ | {"PYTHONPATH": os.pathsep.join(map(os.path.abspath, sys.path))}
    command = [sys.executable, "-c", dedent(script)]
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=300)


@pytest.mark.parametrize(
    "names", [[], [*EDGE_CASE_FILENAMES, None, "", "Z", "\U0001f600", "\uff5e"] * 2]
)
def test_filenames_from_listing_match_spark_sort_order(spark, names):
    files_df = create_filename_df(spark, names)
    assert list(iter_filenames(files_df, from_listing=True)) == list(
        iter_filenames(files_df)
    )


def test_ledger_append_is_idempotent(spark, awkward_tables, tmp_path):
    first_result = ledger_append(
        spark, awkward_tables, str(tmp_path / "ledger")
    ).toArrow()
    rows = {name: rest for name, *rest in to_sorted_rows(first_result)}
    assert rows[LOG_NAMES[0]] == [False, 2, None, None]
    new_entries = {name: rest for name, (is_new, *rest) in rows.items() if is_new}
    assert set(new_entries) == {*LOG_NAMES[1:], "nfcapd.0"}
    assert all(
        count == 1 and recorded_at and elapsed_s >= 0
        for count, recorded_at, elapsed_s in new_entries.values()
    )
    second_result = to_sorted_rows(
        ledger_append(spark, awkward_tables, str(tmp_path / "ledger"))
    )
    assert second_result == [
        (name, False, count, None, None) for name, (_, count, *_) in rows.items()
    ]
