"""Tests for summaries and audits, using small tables and hand-computed expected results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from flowgauge.plans.catalog import PLANS
from tests.building import INNER, NOON, OUTER, feature_row, flow, log_line, write_tables

OTHER_INNER = "243.59.67.20"
SECONDS_TO_MIDNIGHT = 12 * 3600

NETWORKS = [
    dict(network_id=1, cidr="10.0.0.0/8", network_name="site", monitored=True),
    dict(network_id=2, cidr="10.202.113.77/24", network_name="lab", monitored=False),
    dict(
        network_id=3, cidr="10.202.113.0/24", network_name="lab again", monitored=True
    ),
    dict(network_id=4, cidr=f"{OUTER}/33", network_name="too long", monitored=True),
    dict(network_id=5, cidr="2001:db8::/32", network_name="not IPv4", monitored=True),
]
CROSS_NETWORK_FLOWS = [
    flow(),
    flow(),
    flow("10.1.1.1", INNER, bytes=None),
    flow("2001:db8::1", "10.256.0.1"),
]

LEDGER = [
    dict(
        line_no=line_no,
        value=f"2024-02-27 12:00:00 > file # {name} # done within 1 second(s).",
    )
    for line_no, name in enumerate(
        ["nfcapd.done", "nfcapd.done", " nfcapd.quiet ", "NFCAPD.HALF"]
    )
]
LISTING = [
    dict(filename=name, is_file=name != "nfcapd.dir", modified_at=NOON)
    for name in ("nfcapd.done", "nfcapd.half", "nfcapd.new", "nfcapd.dir", "notes.txt")
]


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def make_log_records(filename: str, *lines: str) -> list[dict]:
    return [{"filename": filename, "value": line} for line in lines]


def rows(*records: tuple) -> Counter:
    """Return rows as a multiset for order-independent comparison, with floats rounded."""

    def normalize(value):
        if isinstance(value, list):
            return tuple(value)
        return round(value, 6) if isinstance(value, float) else value

    return Counter(tuple(map(normalize, row)) for row in records)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named plan on the given tables."""

    def run_plan(name: str, condition: str = "true", **tables) -> Counter:
        return rows(
            *PLANS[name](spark, write_tables(tmp_path, **tables))
            .filter(condition)
            .collect()
        )

    return run_plan


def test_self_flow_counts_host_as_its_own_mutual_peer(report):
    flows = [
        flow(),
        flow(),
        flow(INNER, "b", dst_port=None),
        flow(OUTER, INNER, dst_port="22"),
    ]
    flows += [flow(INNER, INNER, dst_port="022"), flow("x", "y"), flow(at=59.9)]
    assert report("distinct_peer_counts", flow_records=flows) == rows(
        (INNER, at(0), 3, 2, 2, 2, 2),
        (INNER, at(60), 1, 0, 0, 1, 0),
        (OUTER, at(0), 1, 1, 1, 1, 1),
        (OUTER, at(60), 0, 1, 0, 0, 1),
        ("b", at(0), 0, 1, 0, 0, 0),
    )


def test_packet_length_features_are_weighted_by_packet_count(report):
    flows = [flow(packets=3, bytes=300), flow(packets=1, bytes=1000)]
    flows += [flow(OUTER, INNER, packets=2, bytes=199)]
    flows += [flow(packets=0), flow(bytes=None), flow(bytes=-1)]
    stddev = math.sqrt((3 * 225**2 + 675**2) / 4)
    assert report("packet_length_features", flow_records=flows) == rows(
        (INNER, at(0), "sent", 4, 4 / 60, 100.0, 1000.0, 325.0, stddev, 0, 3, 0, 1),
        (INNER, at(0), "received", 2, 2 / 60, 99.5, 99.5, 99.5, 0.0, 2, 0, 0, 0),
    )


def test_ewma_baseline_decays_during_idle_minutes(report):
    sent_bytes = [(0, 1000), (1, 500), (1, 500), (2, 0), (4, 10), (1440, 70)]
    flows = [flow(at=60 * minute, bytes=size) for minute, size in sent_bytes]
    assert report("smoothed_host_baseline", flow_records=flows) == rows(
        (INNER, at(0), 1000, 100.0),
        (INNER, at(60), 1000, 190.0),
        (INNER, at(240), 10, 139.51),
        (INNER, at(86400), 70, 7.0),
    )


def test_top_talker_ties_break_lexicographically_and_shares_include_all_hosts(report):
    bytes_by_host = dict.fromkeys(range(1, 12), 100) | {9: 1000}
    log_lines = [
        log_line(ends=f"{INNER}:1 -> 198.51.100.{host}:2", counts=f"1 {size} 1")
        for host, size in bytes_by_host.items()
    ]
    log_lines.append(log_line("2014-06-06 12:59:59.500", counts="1 0 1"))
    tied_hosts = enumerate([1, 10, 11, 2, 3, 4, 5, 6, 7], 2)
    assert report(
        "top_talkers", flow_lines=make_log_records("nfcapd.1", *log_lines)
    ) == rows(
        ("2014-06-06-12", "inner", 1, INNER, 2000, 0, 11, 1.0),
        ("2014-06-06-12", "outer", 1, "198.51.100.9", 0, 1000, 1, 0.5),
        *(
            ("2014-06-06-12", "outer", rank, f"198.51.100.{host}", 0, 100, 1, 0.05)
            for rank, host in tied_hosts
        ),
        ("2014-06-06-13", "inner", 1, INNER, 0, 0, 1, None),
        ("2014-06-06-13", "outer", 1, OUTER, 0, 0, 1, None),
    )


def test_border_traffic_is_grouped_by_collector_direction_and_end_time(report):
    flows = [
        flow(bytes=750),
        flow(bytes=750),
        flow(INNER, OTHER_INNER, bytes=75),
        flow("x", "y"),
    ]
    flows.append(flow(OUTER, INNER, 299.9, packets=None, bytes=None))
    logs = make_log_records("nfcapd.1", log_line())
    assert report("border_traffic_series", flow_records=flows, flow_lines=logs) == rows(
        ("decoded", at(0), "outbound", 2, 10, 1500, 40.0, 1),
        ("decoded", at(0), "internal", 1, 5, 75, 2.0, 2),
        ("decoded", at(300), "inbound", 1, 0, 0, 0.0, 1),
        ("text", datetime(2014, 6, 6, 12, 30), "outbound", 1, 5, 500, 40 / 3, 1),
    )


def test_entropy_excludes_nulls_and_compares_ports_as_strings(report):
    targets = [("a", "80"), ("a", "080"), ("b", None), ("c", None)]
    flows = [flow(INNER, host, src_port=None, dst_port=port) for host, port in targets]
    assert report("traffic_entropy", flow_records=flows) == rows(
        (at(0), "src_ip", 4, 1, 0.0),
        (at(0), "dst_ip", 4, 3, 1.5),
        (at(0), "dst_port", 2, 2, 1.0),
    )


def test_service_rollup_uses_lower_port_and_counts_distinct_sources(report):
    flows = [
        flow(),
        flow("b", protocol="tcp", src_port="00443", dst_port="50000"),
        flow(protocol=None, dst_port="8.0", bytes=None),
        flow(at=SECONDS_TO_MIDNIGHT - 0.1, src_port="123456"),
    ]
    today = date(2024, 2, 27)
    tomorrow = date(2024, 2, 28)
    assert report("service_traffic_rollup", flow_records=flows) == rows(
        ("port", today, "TCP", 443, 2, 10, 1000, 2),
        ("port", today, "UNKNOWN", -1, 1, 5, 0, 1),
        ("port", tomorrow, "TCP", -1, 1, 5, 500, 1),
        ("protocol", today, "TCP", None, 2, 10, 1000, 2),
        ("protocol", today, "UNKNOWN", None, 1, 5, 0, 1),
        ("protocol", tomorrow, "TCP", None, 1, 5, 500, 1),
        ("day", today, None, None, 3, 15, 1000, 2),
        ("day", tomorrow, None, None, 1, 5, 500, 1),
        ("all", None, None, None, 4, 20, 1500, 2),
    )


def test_monitored_flag_uses_longest_prefix_match_then_lowest_id(report):
    assert report(
        "cidr_scoped_traffic", flow_records=CROSS_NETWORK_FLOWS, networks=NETWORKS
    ) == rows(
        (INNER, 2, False, True, 2, 1000, 1, 0), ("10.1.1.1", 1, True, False, 1, 0, 0, 0)
    )


def test_nested_cidr_blocks_do_not_double_count_flows(report):
    matrix = report(
        "network_traffic_matrix", flow_records=CROSS_NETWORK_FLOWS, networks=NETWORKS
    )
    assert matrix == rows(
        (2, None, "lab", None, 2, 10, 1000),
        (1, 2, "site", "lab", 1, 5, 0),
        (None, None, None, None, 1, 5, 500),
    )


def test_heavy_hitter_prefix_requires_two_of_400_flows_not_already_reported(report):
    sources = ["10.0.0.1"] * 391 + [
        "010.0.0.1",
        "10.0.0.2",
        "10.0.0.3",
        "10.0.1.1",
        "10.0.2.1",
    ]
    sources += ["10.1.0.1", "11.1.0.1", "11.2.0.1", "12.0.0.1"] + ["2001:db8::1"] * 300
    assert report("heavy_prefixes", flow_records=map(flow, sources)) == rows(
        ("10.0.0.1/32", 32, 392, 392),
        ("10.0.0.0/24", 24, 394, 2),
        ("10.0.0.0/16", 16, 396, 2),
        ("11.0.0.0/8", 8, 2, 2),
    )


def test_similarity_ignores_destinations_shared_by_more_than_100_hosts(report):
    a, b, c, *others = (f"10.202.113.{octet}" for octet in range(101))
    senders = {
        "d1": [a, b, b],
        "d2": [a, b],
        "d3": [a, c],
        "d4": [c],
        OTHER_INNER: [a, b, c],
    }
    senders |= {"of 100": [a, c, *others], "of 101": [a, b, c, *others]}
    flows = [flow(host, target) for target, hosts in senders.items() for host in hosts]
    assert report("similar_hosts", flow_records=flows) == rows(
        (a, 1, b, 2, 0.5), (a, 2, c, 2, 0.4), (b, 1, a, 2, 0.5), (c, 1, a, 2, 0.4)
    )


def test_frequent_port_sets_require_min_support_of_five_hosts(report):
    hosts_by_service = {
        "TCP/80": "abcde",
        "UDP/53": "abcde",
        "TCP/22": "abcdd",
        "tcp/22": "f",
    }
    hosts_by_service |= {"TCP/1024": "abcdefg", "TCP/0": "abcdefg"}
    flows = [
        flow(host, protocol=service[:3], dst_port=service[4:])
        for service, hosts in hosts_by_service.items()
        for host in hosts
    ]
    assert report("frequent_port_sets", flow_records=flows) == rows(
        (["TCP/80"], 5, 5 / 6), (["UDP/53"], 5, 5 / 6), (["TCP/80", "UDP/53"], 5, 5 / 6)
    )


def test_service_inventory_includes_only_responding_ports(report):
    flows = [flow("scanner", INNER, 100), flow("scanner", INNER, 100, dst_port="22")]
    for start, client in ((0, OUTER), (10, OTHER_INNER)):
        flows.append(flow(client, INNER, start))
        flows.append(flow(INNER, client, start + 1, src_port="443", dst_port="40000"))
    roles = [{"host_ip": INNER, "host_role": "web_server"}]
    assert report("service_inventory", flow_records=flows, host_roles=roles) == rows(
        (INNER, "TCP", "443", "web_server", 2, 1, 2, 1, at(0), at(11.1))
    )


def test_log_is_complete_when_summary_totals_match_body_line_count(report):
    body = [
        log_line(),
        log_line(),
        log_line(ends="192.0.2.1:1 -> 192.0.2.2:2"),
        f"cut off {INNER}",
    ]
    summaries = ["Summary: total flows: 3, total bytes: 9", "Summary: total flows: 1"]
    logs = make_log_records(
        "nfcapd.1", "Date flow start  Duration", "", "  ", *body, *summaries
    )
    logs += make_log_records(
        "nfcapd.2", log_line(), f"Summary: total flows: {'1' * 19}"
    ) + make_log_records("NFCAPD.3", log_line())
    assert report("log_file_quality", flow_lines=logs) == rows(
        ("nfcapd.1", 9, 4, 3, 2, 1, 4, True), ("nfcapd.2", 2, 1, 1, 1, 0, None, False)
    )


def test_unit_suffixed_counts_are_truncated_before_summing(report):
    log_lines = [
        log_line(counts="2 1.9 M 1"),
        log_line(counts="2 1.9M 1"),
        log_line(counts="1G 7 1"),
        log_line(),
    ]
    assert report(
        "unit_scaled_counts", flow_lines=make_log_records("nfcapd.1", *log_lines)
    ) == rows(("nfcapd.1", 4, 3, 1_048_585, 4397, 1_000_000_009, 3_800_507))


def test_deduplication_keeps_lowest_record_id_across_files(report):
    flows = [flow(record_id=7, protocol=None, filename="a")] * 2 + [
        flow(record_id=5, filename="a")
    ]
    flows.append(flow(record_id=3, protocol=None, filename="b", flows=9))
    endpoints = (INNER, "40000", OUTER, "443")
    assert report("duplicate_flow_removal", flow_records=flows) == rows(
        (3, "b", at(0), 100, None, *endpoints, 5, 500, 9, 3, 2),
        (5, "a", at(0), 100, "TCP", *endpoints, 5, 500, 1, 1, 1),
    )


def test_audit_reports_each_rule_violation_separately(report):
    valid_fields = dict(
        InnerOneToMulty=2, fLess100=2, FcountdurationLess1=2, FavePktPerSecond=1
    )
    valid_fields |= dict(fBytes=119, minFpktLen=50, meanLenFsm=59, maxFpktLen=69)
    violations = {
        "negative": dict(bPackets=-1),
        "size_buckets": dict(fLess500=1, bLess500=1),
        "duration_classes": dict(FcountdurationMore1=1),
        "size_order": dict(maxFpktLen=58),
        "mean": dict(meanLenFsm=60),
        "rate": dict(FavePktPerSecond=2),
    }
    features = [
        feature_row(keyIp=rule, **valid_fields | overrides)
        for rule, overrides in violations.items()
    ]
    features += [feature_row(**valid_fields), feature_row(tstamp="2023-02-29-12:00")]
    features += [feature_row(keyIp="twice")] * 2
    assert report("feature_table_audit", stored_features=features) == rows(
        *(("nfcapd.1", rule, "2024-02-27-12:00", rule, 1) for rule in violations),
        ("nfcapd.1", INNER, "2023-02-29-12:00", "bad_minute", 1),
        ("nfcapd.1", "twice", "2024-02-27-12:00", "repeated_key", 2),
    )


def test_hourly_minimum_ignores_zeros_from_idle_direction(report):
    first_file = dict(
        InnerOneToMulty=2, fPackets=4, fBytes=90, minFpktLen=40, maxFpktLen=50
    )
    second_file = dict(
        InnerOneToMulty=1, fPackets=1, fBytes=71, minFpktLen=71, maxFpktLen=71
    )
    features = [feature_row(**first_file, Ftotalduration=1.5)] * 2
    features += [
        feature_row(**second_file, filename="nfcapd.2"),
        feature_row(tstamp="2024-02-27-12:59"),
    ]
    assert report("hourly_feature_rollup", stored_features=features) == rows(
        (INNER, "2024-02-27-12", 2, 5, 161, 0, 0, 40, 71, 53, 0, 0, 0, 1.5, 0.0, 3, 0)
    )


def test_dense_series_sums_across_files_and_zero_fills_idle_minutes(report):
    features = [feature_row(fBytes=7, InnerOneToMulty=1)] * 2
    features.append(feature_row(filename="nfcapd.2", fBytes=7, InnerOneToMulty=1))
    features.append(feature_row(tstamp="2024-02-27-12:59", bBytes=9, OutOneToMulty=3))
    features += [feature_row(keyIp=OUTER), feature_row(tstamp="2024-13-27-12:00")]
    idle_minutes = [0] * 58
    assert report("dense_host_series", stored_features=features) == rows(
        (
            INNER,
            at(0),
            [14, *idle_minutes, 0],
            [0, *idle_minutes, 9],
            [2, *idle_minutes, 3],
        )
    )


def test_missing_capture_slots_span_leap_day_and_ignore_invalid_filenames(report):
    filenames = [
        "nfcapd.202402282359.txt",
        "nfcapd.202403010000",
        "nfcapd.202403010009",
    ]
    filenames += ["nfcapd.202402301200", "other.202402291200"]
    logs = [row for name in filenames for row in make_log_records(name, "")]
    ledger = [dict(line_no=1, value="# nfcapd.202403010015 #")]
    assert report(
        "missing_capture_slots", flow_lines=logs, ledger_lines=ledger
    ) == rows(
        (datetime(2024, 2, 29), datetime(2024, 3, 1), 288),
        (datetime(2024, 3, 1, 0, 10), datetime(2024, 3, 1, 0, 15), 1),
    )


def test_reconciliation_assigns_each_file_one_of_five_states(report):
    features = [
        feature_row(filename=f"nfcapd.{name}")
        for name in ("done", "done", "half", "gone")
    ]
    tables = dict(log_files=LISTING, ledger_lines=LEDGER, stored_features=features)
    assert report("file_state_reconciliation", **tables) == rows(
        ("nfcapd.done", True, 2, "committed"),
        ("nfcapd.quiet", False, 0, "committed_empty"),
        ("NFCAPD.HALF", False, 0, "committed_empty"),
        ("nfcapd.half", True, 1, "interrupted"),
        ("nfcapd.new", True, 0, "pending"),
        ("nfcapd.gone", False, 1, "orphaned"),
    )


def test_pending_files_include_empty_logs(report):
    logs = make_log_records(
        "nfcapd.half", log_line(), log_line(), ""
    ) + make_log_records("nfcapd.done", log_line())
    assert report(
        "pending_files", log_files=LISTING, ledger_lines=LEDGER, flow_lines=logs
    ) == rows(("nfcapd.half", NOON, 3, 2), ("nfcapd.new", NOON, 0, 0))


def test_percentiles_are_discrete_and_exclude_duplicate_and_invalid_rows(report):
    features = [feature_row(fBytes=size) for size in (0, 2, 4, 10, 10)]
    features += [
        feature_row(fBytes=99, bBytes=-1),
        feature_row(fBytes=99, stdLenFqsm=math.inf),
    ]
    features.append(feature_row(keyIp=OUTER, fBytes=5))
    assert report(
        "feature_profile", "feature = 'fbytes'", stored_features=features
    ) == rows(
        ("inner", "fbytes", 4, 1, 0.0, 10.0, 4.0, math.sqrt(14), 2.0, 10.0),
        ("outer", "fbytes", 1, 0, 5.0, 5.0, 5.0, 0.0, 5.0, 5.0),
    )


def test_tied_values_share_rank_and_constant_features_have_no_correlation(report):
    values = [(1, 9, 5), (20, 8, 5), (300, 7, 6), (4000, 0, 7)]
    features = [
        feature_row(fBytes=sent, bBytes=received, fPackets=packets)
        for sent, received, packets in values
    ]
    correlation_with_ties = 4.5 / math.sqrt(5 * 4.5)
    correlations = report(
        "feature_correlations", "correlation IS NOT NULL", stored_features=features
    )
    assert correlations == rows(
        ("bbytes", "fbytes", -1.0),
        ("bbytes", "fpackets", -correlation_with_ties),
        ("fbytes", "fpackets", correlation_with_ties),
    )
