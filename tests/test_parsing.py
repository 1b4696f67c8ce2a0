"""Tests for flow log parsing. Malformed lines are intentional."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from flowgauge.operators.parsing import (
    validate_lines,
    filter_monitored_lines,
    parse_flows,
    rejected_lines,
)
from flowgauge.plans import flows
from flowgauge.settings import Site
from tests.building import INNER, OUTER, log_line, lines, table
from tests.comparing import to_sorted_rows


def parse_field_per_line(spark, raw_lines, field, site=Site()):
    field_by_line = dict(
        to_sorted_rows(
            validate_lines(lines(spark, raw_lines), site).select("value", field)
        )
    )
    return [field_by_line[line] for line in raw_lines]


def test_parses_line_into_typed_flow(spark):
    start_ts = datetime(2014, 6, 6, 12, 30, 1)
    assert to_sorted_rows(parse_flows(lines(spark, [log_line()]))) == [
        ("nfcapd.1", start_ts, 500, "TCP", INNER, "40001", OUTER, "80", 5, 500, 1)
    ]


def test_counts_are_scaled_exactly_and_truncated(spark):
    expected = {
        "1.5 M": 1536,
        "1.5M": 1536,
        "1.9 M": 1945,
        "1.2    G": 1258291,
        "2048.0 G": 2**31,
        "3 -> M": 3072,
        f"0.{'9' * 50} M": 1023,
        "0.00000095367431640625 G": 1,
        "0.00000095367431640624 G": 0,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        f"{2**53 - 1}.9999 M": 2**63 - 1,
        f"{2**53} M": None,
    }
    raw_lines = [log_line(counts=f"1 {text} 1") for text in expected]
    assert parse_field_per_line(spark, raw_lines, "bytes") == list(expected.values())


def test_long_fractions_are_exact_for_any_multiplier(spark):
    site = Site(units={"G": 2**30, "T": 3})
    one_byte_in_gib = f"0.{5**30:030}"
    expected = {
        f"{one_byte_in_gib} G": 1,
        f"{one_byte_in_gib[:-1]}4 G": 0,
        "1.5 G": 3 * 2**29,
        "2 T": 6,
    }
    expected |= {f"0.{'3' * 60} T": 0, f"0.{'3' * 60}4 T": 1}
    raw_lines = (log_line(counts=f"{n} {text} 1") for n, text in enumerate(expected))
    parsed_df = parse_flows(lines(spark, raw_lines), site).select("packets", "bytes")
    assert to_sorted_rows(parsed_df) == list(enumerate(expected.values()))


def test_duration_rounds_half_up_to_milliseconds(spark):
    raw_lines = [
        log_line(duration=text)
        for text in ("0.0005", f"0.0004{'9' * 50}", "7", "4294967.295")
    ]
    assert parse_field_per_line(spark, raw_lines, "duration_ms") == [
        1,
        0,
        7000,
        4294967295,
    ]


def test_rejection_reason_is_first_failed_check(spark):
    expected = {
        log_line(ends=f"{INNER}:1 {OUTER}:8.0"): None,
        log_line(ends=f"{INNER}:1 <-> {OUTER}:80", counts="5 500"): None,
        f"  {log_line(counts='5 500 ?')}  ": None,
        log_line(start="9999-12-31 23:59:59", duration="0.999"): None,
        log_line(ends=f"{INNER}:1->{OUTER}:80"): "token_count",
        log_line(counts="5 4.4 K 1"): "token_count",
        log_line().replace(" ", "\t"): "token_count",
        log_line(start="2023-02-29 12:00:00", duration="x"): "start",
        log_line(start="2024-02-28 24:00:00"): "start",
        log_line(start="2024-02-28 12:00:00Z"): "start",
        log_line(duration="-0.5"): "duration",
        log_line(start="9999-12-31 23:59:59", duration="1"): "duration",
        log_line(ends=f"{INNER} -> {OUTER}:80", counts="x y"): "endpoint",
        log_line(ends=f"{INNER}:1 -> ::ffff:{OUTER}.53"): "endpoint",
        log_line(counts="5 1.5 1"): "count",
        log_line(counts="5 500 "): "count",
    }
    assert parse_field_per_line(spark, list(expected), "reason") == list(
        expected.values()
    )


def test_filters_lines_by_marker_and_filename_prefix(spark):
    monitored_lines = ["10.159.67.4", "202.113. and 59.67.", "10.159.67.4"]
    rows = [
        ("nfcapd", line)
        for line in [*monitored_lines, "10.4.59.67:80", "12:30:59.670", "202x113x"]
    ]
    rows += [("NFCAPD.1", log_line()), ("old_nfcapd.1", log_line())]
    logs_df = table(
        spark, "flow_lines", ({"filename": name, "value": line} for name, line in rows)
    )
    assert sorted(
        line for _, line in to_sorted_rows(filter_monitored_lines(logs_df))
    ) == sorted(monitored_lines)
    assert rejected_lines(logs_df).count() == len(monitored_lines)


def test_markers_and_units_are_configurable(spark):
    site = Site(markers=("192.0.2.",), units={"K": 1000, "M": 1000000})
    logs_df = lines(
        spark, [log_line(), log_line(ends="192.0.2.1:1 -> a:2", counts="4.4 K 1.9 M 1")]
    )
    assert to_sorted_rows(parse_flows(logs_df, site).select("packets", "bytes")) == [
        (4400, 1900000)
    ]


@pytest.mark.parametrize(
    "settings",
    [{"markers": ()}, {"markers": "10."}, {"units": {"]": 2}}, {"units": {"M": 0}}],
)
def test_invalid_settings_raise_value_error(settings):
    with pytest.raises(ValueError):
        Site(**settings)


def test_strict_parsing_raises_with_filename_on_malformed_line(spark):
    assert (
        parse_flows(lines(spark, [log_line(), "unmonitored junk"]), strict=True).count()
        == 1
    )
    malformed_df = lines(
        spark, [log_line(), log_line(counts="5 n/a 1")], "nfcapd.damaged"
    )
    with pytest.raises(
        PySparkException, match=r"malformed line \(count\) in nfcapd.damaged"
    ):
        parse_flows(malformed_df, strict=True).count()


def test_strict_mode_quarantines_rejected_lines_before_raising(
    spark, awkward_tables, tmp_path
):
    quarantine_path = str(tmp_path / "quarantine")
    with pytest.raises(PySparkException, match="malformed line .* in nfcapd"):
        flows.rejected_lines(spark, awkward_tables, quarantine_path, strict=True)
    assert not spark.read.parquet(quarantine_path).isEmpty()
