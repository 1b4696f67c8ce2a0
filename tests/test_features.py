"""Tests for the host-minute feature vector against hand-computed values."""

from __future__ import annotations

import math

import pytest

from flowgauge import host_minute_features, parse_flows, schemas
from flowgauge.operators.features import format_feature_lines
from flowgauge.operators.quality import audit_features
from flowgauge.plans import features as plans
from flowgauge.sources.tables import read_features, read_flows
from tests.building import INNER, flow, log_line, lines, make_records_df
from tests.comparing import assert_tables_equal, to_sorted_rows

# Synthetic log with a flow on each boundary, a unit suffix, a self-flow and unmonitored traffic.
LOG = """\
Date flow start          Duration Proto  Src IP Addr:Port     Dst IP Addr:Port  Packets Bytes Flows
2014-06-06 12:30:01.000     0.500 TCP    202.113.1.1:40001 -> 198.51.100.7:80         1    99     1
2014-06-06 12:30:10.000     1.000 TCP    202.113.1.1:40002 -> 198.51.100.7:80         2   100     1
2014-06-06 12:30:20.000     1.500 TCP    202.113.1.1:40003 -> 198.51.100.7:80         5   502     1
2014-06-06 12:30:30.000     2.000 TCP    198.51.100.7:80   -> 202.113.1.1:40001       4  1000     1
2014-06-06 12:30:59.500     0.500 UDP    198.51.100.7:53   -> 202.113.1.1:40004       3 1.5 M     1
2014-06-06 12:30:40.000     0.000 UDP    59.67.0.9:123     -> 59.67.0.9:123           1   500     1
2014-06-06 12:30:45.000     0.000 ICMP   198.51.100.7:0    -> 203.0.113.5:8.0         1    84     1
Summary: total flows: 7
"""

EXPECTED_LINES = [
    "198.51.100.7,2014-06-06-12:30,4,1000,8,701,1000,1000,1000,0.0,99,502,233,189.74192999967087,"
    "2.0,2.0,1,0,3.0,1.0,1,2,0,1,0,1,0,1,1,0,16,11,1,3",
    "198.51.100.7,2014-06-06-12:31,3,1536,0,0,1536,1536,1536,0.0,0,0,0,0.0,"
    "0.5,0.5,0,1,0.0,0.0,0,0,0,0,0,0,0,0,1,0,25,0,1,0",
    "202.113.1.1,2014-06-06-12:30,8,701,4,1000,99,502,233,189.74192999967087,1000,1000,1000,0.0,"
    "3.0,1.0,1,2,2.0,2.0,1,0,1,0,1,0,1,0,0,1,11,16,3,1",
    "202.113.1.1,2014-06-06-12:31,0,0,3,1536,0,0,0,0.0,1536,1536,1536,0.0,"
    "0.0,0.0,0,0,0.5,0.5,0,1,0,0,0,0,0,0,0,1,0,25,0,1",
    "59.67.0.9,2014-06-06-12:30,2,1000,0,0,500,500,500,0.0,0,0,0,0.0,"
    "0.0,0.0,0,2,0.0,0.0,0,0,0,0,0,0,2,0,0,0,16,0,2,0",
]


def test_sample_log_produces_expected_feature_lines(spark):
    formatted_df = format_feature_lines(
        host_minute_features(parse_flows(lines(spark, LOG.splitlines())))
    )
    scopes = ["outer", "outer", "inner", "inner", "inner"]
    assert to_sorted_rows(formatted_df.select("line", "scope")) == list(
        zip(EXPECTED_LINES, scopes)
    )


def test_flows_are_bucketed_by_calendar_minute_of_end_time(spark):
    cases = [
        ("2014-06-06 12:30:59.500", "0.499", "2014-06-06-12:30"),
        ("2014-06-06 12:30:59.500", "0.500", "2014-06-06-12:31"),
        ("2014-06-27 23:59:59.000", "2.000", "2014-06-28-00:00"),
        ("2014-12-27 23:59:59.000", "2.000", "2014-12-28-00:00"),
        ("2014-12-31 23:59:59.000", "2.000", "2015-01-01-00:00"),
        ("2014-02-28 23:59:59.000", "2.000", "2014-03-01-00:00"),
        ("2016-02-28 23:59:59.000", "2.000", "2016-02-29-00:00"),
        ("2014-03-09 01:59:59.000", "1811", "2014-03-09-02:30"),
        ("1969-12-31 23:59:59.000", "0.500", "1969-12-31-23:59"),
    ]
    log = [
        log_line(start, duration, counts=f"{n} 1 1")
        for n, (start, duration, _) in enumerate(cases)
    ]
    features_df = host_minute_features(parse_flows(lines(spark, log))).filter(
        f"keyIp = '{INNER}'"
    )
    assert to_sorted_rows(features_df.select("fPackets", "tstamp")) == list(
        enumerate(c[2] for c in cases)
    )


def test_large_byte_counts_match_arbitrary_precision_arithmetic(spark):
    max_long = 2**63 - 1
    cases = [
        [2**33 + 1, 2**33, 2**33 + 3],
        [0, 1, 2**62],
        [2**61] * 3,
        [2**62] * 2,
        [max_long] * 3,
    ]
    cases += [
        [max_long, max_long - 1, max_long - 7],
        [0, 0, 5, max_long, max_long, max_long],
        [max_long] * 61,
        [2**42 - 1, 2**42],
    ]
    flows = (
        flow(at=60 * n, bytes=size) for n, sizes in enumerate(cases) for size in sizes
    )
    features_df = (
        host_minute_features(make_records_df(spark, flows))
        .filter(f"keyIp = '{INNER}'")
        .orderBy("tstamp")
    )
    for row, sizes in zip(features_df.collect(), cases, strict=True):
        mean = sum(sizes) // len(sizes)
        stddev = math.sqrt(sum((size - mean) ** 2 for size in sizes) // len(sizes))
        total, rate = (
            value if value <= max_long else None
            for value in (sum(sizes), sum(sizes) // 60)
        )
        assert (row.fBytes, row.FavePktPerSecond, row.fPackets) == (
            total,
            rate,
            5 * len(sizes),
        )
        assert (row.meanLenFsm, row.stdLenFqsm) == (
            mean,
            pytest.approx(stddev, rel=1e-15),
        )


def test_features_satisfy_invariants_regardless_of_row_order(spark, awkward_tables):
    flows_df = read_flows(spark, awkward_tables)
    features_df = host_minute_features(flows_df)
    assert audit_features(features_df).isEmpty()
    endpoint_count = features_df.selectExpr(
        "sum(InnerOneToMulty + OutOneToMulty)"
    ).first()[0]
    assert endpoint_count == 2 * flows_df.count()
    assert_tables_equal(
        host_minute_features(flows_df.repartition(5, "bytes")), features_df
    )


def test_csv_export_round_trips_stored_features(spark, site_tables, tmp_path):
    stored_df = read_features(spark, site_tables)
    exported_df = plans.feature_csv_lines(spark, site_tables, str(tmp_path / "out"))
    written_lines = [
        (part_file.parent.name.removeprefix("scope="), line)
        for part_file in tmp_path.glob("out/scope=*/part-*")
        for line in part_file.read_text().splitlines()
    ]
    assert sorted(written_lines) == sorted(
        to_sorted_rows(exported_df.select("scope", "line"))
    )
    parsed_df = spark.read.schema(schemas.to_ddl(schemas.FEATURE_LINE)).csv(
        str(tmp_path / "out")
    )
    assert to_sorted_rows(parsed_df.drop("scope")) == to_sorted_rows(
        stored_df.drop("filename")
    )
