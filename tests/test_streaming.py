"""Test that streaming jobs match batch results regardless of ordering, batching and restarts."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from flowgauge import cli
from flowgauge.functions.rows import pushdown_barrier
from flowgauge.operators import skew
from flowgauge.sinks import upsert_table
from flowgauge.sinks.upsert_table import UpsertTable
from flowgauge.streaming.fanout import LiveFanoutAlerts
from flowgauge.streaming.runner import LiveJob, read_record_stream
from flowgauge.streaming.sessions import LiveHostSessions
from flowgauge.streaming.traffic import (
    LiveDistinctTraffic,
    LiveHostMinutes,
    LiveHostRates,
)
from flowgauge.streaming.unanswered import LiveUnansweredFlows
from tests.building import (
    INNER,
    OUTER,
    make_arrow_table,
    flow,
    make_records_df,
    write_tables,
)
from tests.comparing import to_sorted_rows

SQL_DEFINITION_BY_JOB = {
    LiveHostMinutes: "live_host_minutes",
    LiveHostRates: "sliding_host_rates",
    LiveDistinctTraffic: "distinct_hourly_traffic",
    LiveHostSessions: "host_sessions",
    LiveFanoutAlerts: "fanout_alerts",
    LiveUnansweredFlows: "unanswered_flows",
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes one input file and runs a job from its checkpoint."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_run(job: LiveJob, rows: pa.Table | list[dict]) -> None:
        rows = (
            rows
            if isinstance(rows, pa.Table)
            else make_arrow_table("flow_records", rows)
        )
        pq.write_table(rows, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")
        job.run(read_record_stream(spark, str(input_dir), files_per_batch=1))

    return write_and_run


@pytest.mark.parametrize("kind", SQL_DEFINITION_BY_JOB)
def test_empty_batch_produces_no_output(spark, deliver, tmp_path, kind):
    job = kind(spark, str(tmp_path / "job"))
    deliver(job, [])
    assert job.read().isEmpty()


def test_late_flow_merges_two_sessions(spark, deliver, tmp_path):
    job = LiveHostSessions(spark, str(tmp_path / "job"))
    deliver(job, [flow(at=0), flow(at=600), flow(at=900.001)])
    assert to_sorted_rows(job.read().select("flow_count")) == [(1,), (1,), (1,)]
    deliver(job, [flow(at=300)])
    assert to_sorted_rows(job.read().select("flow_count")) == [(1,), (3,)]


def test_late_reply_clears_unanswered_flow_but_self_match_does_not(
    spark, deliver, tmp_path
):
    job = LiveUnansweredFlows(spark, str(tmp_path / "job"))
    self_flow = flow(INNER, INNER, src_port="7", dst_port="7", record_id=2)
    deliver(job, [flow(record_id=1), self_flow])
    assert to_sorted_rows(job.read().select("record_id")) == [(1,), (2,)]
    deliver(
        job,
        [
            flow(OUTER, INNER, -5, src_port="443", dst_port="40000", record_id=3),
            self_flow,
        ],
    )
    assert to_sorted_rows(job.read().select("record_id")) == [(2,)]


def test_reply_matching_evaluates_batch_once_and_collects_hours_once(
    spark, tmp_path, monkeypatch
):
    job = LiveUnansweredFlows(spark, str(tmp_path / "job"))
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda value: rows_read.add(1) or value)
    batch_df = job.updates(make_records_df(spark, [flow(at=60 * n) for n in range(5)]))
    original_collect = type(batch_df).collect
    collected_columns = []

    def collect_spy(df):
        collected_columns.append(df.columns)
        return original_collect(df)

    monkeypatch.setattr(type(batch_df), "collect", collect_spy)
    job.write_batch(
        batch_df.withColumn("src_ip", pushdown_barrier(counting_udf("src_ip"))), 0
    )
    assert (rows_read.value, collected_columns) == (5, [["hour", "count"]])
    assert job.read().count() == 5


def test_reply_matching_across_hour_boundary_with_nulls_duplicates_and_compaction(
    spark, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert_table, "MAX_PARTS", 1)
    job = LiveUnansweredFlows(spark, str(tmp_path / "job"))
    columns = ("start_ts", "protocol", "src_ip", "src_port", "dst_ip", "dst_port")
    edge_cases = [flow(at=300, record_id=9) | {name: None} for name in columns]
    edge_cases += [flow(at=start, record_id=2) for start in (100, 100, 101)]
    deliver(job, [flow(at=-1, record_id=1), *edge_cases])
    assert to_sorted_rows(job.read().select("record_id")) == [(1,), (2,), (2,)]
    deliver(
        job,
        [
            flow(OUTER, INNER, 4, src_port="443", dst_port="40000", record_id=3),
            *edge_cases,
        ],
    )
    assert to_sorted_rows(job.read().select("record_id")) == [(2,), (2,)]
    assert len(job.table.superseded()) == 2


@pytest.mark.parametrize(("rows_per_shard", "versions"), [(3, 6), (2, 2)])
def test_duplicates_count_once_and_are_dropped_before_write_only_under_skew(
    spark, tmp_path, monkeypatch, rows_per_shard, versions
):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", rows_per_shard)
    job = LiveUnansweredFlows(spark, str(tmp_path / "job"))
    rows = [flow(record_id=1), flow(at=60, record_id=None)]
    rows += [flow(src_ip=None, record_id=2), flow(start_ts=None, record_id=3)]
    job.write_batch(job.updates(make_records_df(spark, rows * 3)), 0)
    assert [row.record_id for row in job.read().orderBy("start_ts").collect()] == [
        1,
        None,
    ]
    assert job.table.versions().count() == versions


@pytest.mark.parametrize("kind", [LiveHostRates, LiveDistinctTraffic])
def test_late_records_are_never_dropped(spark, deliver, tmp_path, kind):
    job = kind(spark, str(tmp_path / "job"))
    deliver(job, [flow(at=0, bytes=1)])
    deliver(
        job, [flow(at=-3600, bytes=2), flow(start_ts=datetime(1970, 1, 1), bytes=3)]
    )
    assert to_sorted_rows(job.read().select("bytes").distinct()) == [(1,), (2,), (3,)]


@pytest.mark.parametrize(
    "kind", [LiveHostSessions, LiveFanoutAlerts, LiveUnansweredFlows]
)
def test_small_batch_scans_only_affected_hour_partitions(
    spark, deliver, tmp_path, monkeypatch, kind
):
    job = kind(spark, str(tmp_path / "job"))
    deliver(
        job,
        [
            flow(f"{INNER}{n}", at=3600 * hour + 60)
            for hour in range(10)
            for n in range(5)
        ],
    )
    original_scan = UpsertTable._scan
    scanned_row_counts = []

    def scan_spy(table, parts):
        versions_df = original_scan(table, parts)
        scanned_row_counts.append(versions_df.count())
        return versions_df

    monkeypatch.setattr(UpsertTable, "_scan", scan_spy)
    deliver(job, [flow(at=90), flow(start_ts=datetime(1970, 1, 1))])
    assert max(scanned_row_counts) == 5


def test_replayed_batch_reads_same_snapshot_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert_table, "MAX_PARTS", 3)
    schema = {"start_ts": "timestamp_ntz", "src_ip": "string", "bytes": "bigint"}
    table = UpsertTable(
        spark, str(tmp_path / "table"), schema, ["start_ts", "src_ip"], "start_ts"
    )
    affected_times_df = make_records_df(spark, [flow()]).select("start_ts")
    table.upsert(
        make_records_df(spark, [flow("still", bytes=7), flow("busy", bytes=0)]), 0
    )
    for batch_id in (1, 2, 3, 3, 4, 5, 5):
        snapshot_df = table.read_before(batch_id, affected_times_df).select(
            "src_ip", "bytes"
        )
        assert to_sorted_rows(snapshot_df) == [("busy", batch_id - 1), ("still", 7)]
        table.upsert(make_records_df(spark, [flow("busy", bytes=batch_id)]), batch_id)
    assert to_sorted_rows(table.read().select("src_ip", "bytes")) == [
        ("busy", 5),
        ("still", 7),
    ]
    assert (table.versions().count(), len(table.superseded())) == (3, 6)


def test_state_store_config_does_not_leak_into_session(spark, deliver, tmp_path):
    original_conf = spark.conf.getAll
    deliver(LiveHostRates(spark, str(tmp_path / "job")), [flow()])
    assert spark.conf.getAll == original_conf
    assert "RocksDB" in (tmp_path / "job/checkpoint/offsets/0").read_text()


def test_cli_resumes_live_view_from_checkpoint(spark, deliver, tmp_path, capsys):
    job = LiveHostMinutes(spark, str(tmp_path / "job"))
    deliver(job, [flow(bytes=4000)])
    pq.write_table(
        make_arrow_table("flow_records", [flow(bytes=321)]),
        tmp_path / "inbox/late.parquet",
    )
    cli.main(["live", "host_minutes", str(tmp_path / "inbox"), job.folder])
    assert "4321" in capsys.readouterr().out


def test_reports_and_live_views_accept_custom_marker(spark, tmp_path, capsys):
    rows = [flow("192.0.2.9"), flow(INNER)]
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table("flow_records", rows), tmp_path / "inbox/first.parquet"
    )
    for command in (
        ["run", "daily_peer_churn", write_tables(tmp_path, flow_records=rows)],
        ["live", "host_sessions", str(tmp_path / "inbox"), str(tmp_path / "job")],
    ):
        cli.main([*command, "--marker", "192.0.2."])
        output = capsys.readouterr().out
        assert "192.0.2.9" in output and INNER not in output
