"""Boundary tests for reports, using small flow datasets and hand-computed expected results."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import accumulate

import pytest

from flowgauge import parse_flows
from flowgauge.models.distributions import feature_drift
from flowgauge.operators import (
    connections,
    detection,
    history,
    host_series,
    peers,
    quality,
    traffic,
    triage,
)
from flowgauge.operators.incidents import summarise_incident_contacts
from tests.building import (
    INNER,
    NOON,
    OUTER,
    feature_row,
    flow,
    log_line,
    lines,
    make_records_df,
    table,
)
from tests.comparing import to_sorted_rows

INT64_MAX = 2**63 - 1
SECONDS_PER_DAY = 86400


def at(seconds: float):
    return NOON + timedelta(seconds=seconds)


def reply_flow(seconds: float, **overrides) -> dict:
    return flow(OUTER, INNER, seconds, src_port="443", dst_port="40000", **overrides)


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_connection_stays_open_after_gap_of_exactly_one_minute(spark):
    flows = [
        flow(at=0, duration_ms=10_000, bytes=100, record_id=1),
        flow(at=0, duration_ms=10_000, bytes=100, record_id=1),
        reply_flow(1, duration_ms=-5, bytes=None, record_id=2),
        reply_flow(70, duration_ms=0, bytes=30, record_id=3),
        reply_flow(130.001, duration_ms=0, bytes=7, record_id=4),
    ]
    assert collect_sorted(
        connections.two_way_connections(make_records_df(spark, flows))
    ) == [
        (1, "TCP", INNER, "40000", OUTER, "443", at(0), at(70), 1, 100, 2, 30),
        (4, "TCP", OUTER, "443", INNER, "40000", at(130.001), at(130.001), 1, 7, 0, 0),
    ]


def test_flood_episode_requires_fifteen_sources_per_minute(spark):
    sources_by_minute = {
        0: range(15),
        1: range(10, 26),
        2: [*range(14), 0],
        3: range(15),
    }
    flows = [
        flow(f"bot{n}", INNER, 60 * minute, packets=3, bytes=2)
        for minute, bots in sources_by_minute.items()
        for n in bots
    ]
    flows.append(flow("large", INNER, 120, packets=4))
    flows.append(flow("udp", INNER, 120, packets=1, protocol="UDP"))
    assert collect_sorted(detection.detect_floods(make_records_df(spark, flows))) == [
        (INNER, at(0), at(60), 31, 26, 16, 62),
        (INNER, at(180), at(180), 15, 15, 15, 30),
    ]


def test_scan_requires_twenty_distinct_targets(spark):
    flows = [flow("sweeper", f"h{n % 20}", packets=1) for n in range(21)]
    flows += [flow("almost", f"h{n % 19}", packets=1) for n in range(40)]
    flows += [flow("prober", INNER, packets=1, dst_port=str(n)) for n in range(20)]
    flows += [
        flow("split", f"h{n}", 299.9 if n else 299.899, packets=1) for n in range(20)
    ]
    assert collect_sorted(detection.detect_scans(make_records_df(spark, flows))) == [
        (NOON, "prober", "port_scan", INNER, 20, 20),
        (NOON, "sweeper", "sweep", "443", 20, 21),
    ]


def test_beaconing_requires_ten_contacts_and_80_percent_regular_intervals(spark):
    intervals = {
        "steady": [100] * 6 + [90, 110, 89, 111],
        "unsteady": [100] * 6 + [90, 111, 89, 111],
        "brief": [100] * 8 + [0],
    }
    flows = [
        flow(INNER, dst, start)
        for dst in intervals
        for start in accumulate(intervals[dst], initial=0)
    ]
    assert collect_sorted(
        detection.detect_beaconing(make_records_df(spark, flows))
    ) == [(INNER, "steady", "443", 11, 8, 100.0, at(0), at(1000))]


def test_incident_time_bounds_are_inclusive(spark):
    flows = [
        flow(INNER, "b", -10, duration_ms=10_000, bytes=5),
        flow(INNER, "early", -10, duration_ms=9_999),
        flow("a", INNER, 100, bytes=5),
        flow("late", INNER, 100.001, bytes=6),
        flow(INNER, INNER, 50, bytes=None),
    ]
    tickets = [
        {"incident_id": 1, "host_ip": INNER, "begin_ts": at(0), "end_ts": at(100)},
        {"incident_id": 2, "host_ip": INNER, "begin_ts": at(60)},
        {"incident_id": 3, "begin_ts": at(0)},
    ]
    summary_df = summarise_incident_contacts(
        table(spark, "incidents", tickets), make_records_df(spark, flows)
    )
    assert collect_sorted(summary_df) == [
        (1, 3, 10, 3, "a"),
        (2, 2, 11, 2, "late"),
        (3, 0, 0, 0, None),
    ]


def test_rolling_windows_count_idle_minutes(spark):
    contacts = [(0, "a", 1), (4, "b", 2), (5, "b", 4), (59, "c", None), (60, "c", 8)]
    flows = (
        flow(INNER, peer, 60 * minute, bytes=size) for minute, peer, size in contacts
    )
    assert collect_sorted(
        host_series.compute_rolling_host_features(make_records_df(spark, flows))
    ) == [
        (INNER, at(0), 1, 1, 1, 1, 1, 1, None),
        (INNER, at(240), 2, 3, 2, 2, 3, 2, 3),
        (INNER, at(300), 2, 6, 1, 3, 7, 2, 0),
        (INNER, at(3540), 1, 0, 1, 4, 7, 3, 53),
        (INNER, at(3600), 2, 8, 1, 4, 14, 2, 0),
    ]


def test_p95_billing_rate_is_274th_of_288_windows(spark):
    active_windows = {"10.202.113.1": 15, "11.202.113.1": 14}
    flows = [
        flow(ip, at=300 * n, bytes=300 * (n + 1))
        for ip in active_windows
        for n in range(active_windows[ip])
    ]
    assert collect_sorted(traffic.subnet_peak_rates(make_records_df(spark, flows))) == [
        (
            "10.202.113",
            NOON.date(),
            "sent",
            pytest.approx(8 * 120 / 288),
            8.0,
            120.0,
            at(4200),
        ),
        (
            "11.202.113",
            NOON.date(),
            "sent",
            pytest.approx(8 * 105 / 288),
            0.0,
            112.0,
            at(3900),
        ),
    ]


def test_back_to_back_flows_are_not_concurrent(spark):
    intervals = [(0, 10_000), (10, 100_000), (70, 1), (70, 0), (90, 5_000)]
    flows_df = make_records_df(
        spark, (flow(at=start, duration_ms=duration) for start, duration in intervals)
    )
    assert collect_sorted(connections.compute_peak_concurrent_flows(flows_df)) == [
        (INNER, 4, 2, at(70))
    ]


def test_proration_skips_minutes_with_zero_overlap(spark):
    flows_df = make_records_df(
        spark,
        [flow(at=30, duration_ms=90_000, bytes=900), reply_flow(60, duration_ms=0)],
    )
    assert collect_sorted(host_series.compute_prorated_minute_traffic(flows_df)) == [
        (INNER, at(0), 300.0, 0.0),
        (INNER, at(60), 600.0, 500.0),
    ]


def test_spike_requires_over_ten_deviations_and_ten_minutes_of_history(spark):
    sizes = [100] * 9 + [9000, 110, 111]
    flows_df = make_records_df(
        spark, (flow(at=60 * n, bytes=size) for n, size in enumerate(sizes))
    )
    assert collect_sorted(detection.detect_volume_spikes(flows_df)) == [
        (INNER, at(660), 111, 100, 0)
    ]


def test_asymmetric_upload_requires_ten_megabytes_and_ten_to_one_ratio(spark):
    bytes_by_peer = {
        "just": (10**7, 10**6),
        "answered": (10**7, 10**6 + 1),
        "small": (10**7 - 1, 0),
    }
    flows = [flow(INNER, peer, bytes=sent) for peer, (sent, _) in bytes_by_peer.items()]
    flows += [
        flow(peer, INNER, bytes=received)
        for peer, (_, received) in bytes_by_peer.items()
    ]
    flows.append(flow("10.59.67.2", "just", SECONDS_PER_DAY))
    assert collect_sorted(
        detection.detect_asymmetric_uploads(make_records_df(spark, flows))
    ) == [(INNER, "just", NOON.date(), 10**7, 10**6, 2)]


def test_churn_counts_peers_as_new_once_and_retained_only_from_previous_day(spark):
    daily_peers = {0: "ab", 1: "bcc", 3: "ad"}
    flows_df = make_records_df(
        spark,
        (
            flow(INNER, peer, SECONDS_PER_DAY * day)
            for day in daily_peers
            for peer in daily_peers[day]
        ),
    )
    assert collect_sorted(peers.daily_peer_churn(flows_df)) == [
        (INNER, date(2024, 2, 27), 2, 2, 0, 0),
        (INNER, date(2024, 2, 28), 2, 1, 1, 1),
        (INNER, date(2024, 3, 1), 2, 1, 0, 0),
    ]


def test_lateness_is_measured_in_whole_minutes_before_file_start(spark):
    flows = [
        flow(at=seconds, duration_ms=0, bytes=1)
        for seconds in (400, 0, -0.001, -60, -60.001)
    ]
    flows.append(flow(filename="nfcapd.no-time"))
    assert collect_sorted(
        quality.build_late_flow_report(make_records_df(spark, flows))
    ) == [
        (0, 2, 2, 1, 0.4),
        (1, 2, 2, 1, 0.8),
        (2, 1, 1, 1, 1.0),
    ]


def test_overlapping_alerts_merge_into_one_case(spark):
    intervals = [
        ("sweep", 0, 300),
        ("sweep", 0, 300),
        ("beacon", 300, 310),
        ("flood", 310.001, 400),
    ]
    rows = [
        {"kind": kind, "host_ip": "a", "begin_ts": at(start), "end_ts": at(end)}
        for kind, start, end in intervals
    ]
    alerts_df = table(spark, "incidents", rows).withColumnsRenamed(
        {"begin_ts": "first_ts", "end_ts": "last_ts"}
    )
    tickets = [
        {"incident_id": 1, "host_ip": "a", "begin_ts": at(400)},
        {"incident_id": 2, "host_ip": "a", "begin_ts": at(-9), "end_ts": at(-0.001)},
    ]
    cases_df = triage.merge_into_cases(alerts_df)
    outcomes_df = triage.match_tickets(cases_df, table(spark, "incidents", tickets))
    assert [tuple(row) for row in outcomes_df.orderBy("outcome").collect()] == [
        ("a", at(310.001), at(400), 1, ["flood"], 1, "confirmed"),
        ("a", None, None, None, None, 2, "missed"),
        ("a", at(0), at(310), 3, ["beacon", "sweep"], None, "unticketed"),
    ]


def test_drift_is_ks_statistic_between_consecutive_days(spark):
    sizes_by_day = {"01": [1, 2, 3, 4], "02": [3, 9], "04": [5]}
    rows = [
        feature_row(tstamp=f"2024-03-{day}-00:0{n}", fBytes=size)
        for day, sizes in sizes_by_day.items()
        for n, size in enumerate(sizes)
    ]
    drift_df = feature_drift(table(spark, "stored_features", rows)).filter(
        "feature LIKE '_bytes'"
    )
    assert collect_sorted(drift_df) == [
        (date(2024, 3, 2), "inner", "bbytes", 2, 4, 0.0),
        (date(2024, 3, 2), "inner", "fbytes", 2, 4, 0.5),
    ]


def test_reports_tolerate_counter_overflow(spark):
    log_lines = [
        log_line(counts=f"1 {INT64_MAX} 1"),
        log_line(ends=f"{OUTER}:1 -> 10.59.67.2:2", counts="1 10 1"),
    ]
    talkers_df = traffic.top_talkers(parse_flows(lines(spark, log_lines)))
    assert collect_sorted(talkers_df.drop("hour_label")) == [
        ("inner", 1, INNER, INT64_MAX, 0, 1, 1.0),
        ("inner", 2, "10.59.67.2", 0, 10, 1, pytest.approx(10 / INT64_MAX, abs=0)),
        ("outer", 1, OUTER, 10, INT64_MAX, 2, 1.0),
    ]
    flows_df = make_records_df(
        spark, [flow(bytes=INT64_MAX), flow(bytes=INT64_MAX), flow(at=600, bytes=1)]
    )
    series_df = traffic.border_traffic_series({"decoded": flows_df}).select(
        "bytes", "bits_per_second"
    )
    assert to_sorted_rows(series_df) == [
        (1, 8 / 300),
        (None, pytest.approx(2 * INT64_MAX * 8 / 300)),
    ]
    rolling_df = host_series.compute_rolling_host_features(flows_df)
    assert to_sorted_rows(rolling_df.select("bytes_5", "bytes_60")) == [
        (1, None),
        (None, None),
    ]
    first_minute = (
        host_series.smoothed_host_baseline(flows_df).orderBy("minute_start").first()
    )
    assert (first_minute.sent_bytes, first_minute.baseline) == (
        None,
        pytest.approx(INT64_MAX / 5),
    )

    features = [
        feature_row(filename=name, fBytes=INT64_MAX, InnerOneToMulty=1) for name in "ab"
    ]
    hourly_row = history.compute_hourly_rollup(
        table(spark, "stored_features", features)
    ).first()
    assert (hourly_row.fBytes, hourly_row.meanLenFsm) == (None, INT64_MAX)
    series_row = history.dense_host_series(
        table(spark, "stored_features", features)
    ).first()
    assert series_row.sent_bytes == [None, *[0] * 59]
