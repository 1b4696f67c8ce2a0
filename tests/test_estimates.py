"""Tests that sketches and samples stay within their documented error bounds."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from flowgauge.operators import sketches
from flowgauge.plans.estimates import approx_distinct_peers
from tests.building import INNER, flow, make_records_df, write_tables
from tests.comparing import assert_tables_equal, to_sorted_rows


@pytest.fixture(scope="module")
def traffic() -> list[dict]:
    """Return flows whose cardinality exceeds every sketch's capacity, with edge cases and duplicates."""
    rng = random.Random(11)
    rows = [
        flow(
            rng.choice([INNER, INNER, f"10.59.67.{rng.randrange(30)}", "1 a"]),
            f"h{int(rng.paretovariate(0.6)) if record_id % 3 == 0 else rng.randrange(90000)}",
            at=rng.randrange(200000),
            record_id=record_id,
            protocol=rng.choice(["TCP", "TCP", "UDP", None]),
            packets=rng.choice([None, -1, 1, 2**60 + 1]),
            bytes=int(rng.lognormvariate(8, 3)),
        )
        for record_id in range(90000)
    ]
    return [
        *rows,
        *rows[:500],
        flow("59.67.", "", protocol="ESP", bytes=None, record_id=-1),
    ]


def test_daily_and_overall_distinct_peer_estimates_are_within_tolerance(
    spark, traffic, tmp_path
):
    peers = defaultdict(list)
    for row in traffic:
        day = (row["start_ts"] + timedelta(milliseconds=row["duration_ms"])).date()
        for period in (str(day), "all") if row["src_ip"] != "1 a" else ():
            peers[row["src_ip"], period].append(row["dst_ip"])
    rows = to_sorted_rows(
        approx_distinct_peers(spark, write_tables(tmp_path, flow_records=traffic))
    )
    assert {(host, period): n for host, period, n, _ in rows} == {
        k: len(peers[k]) for k in peers
    }
    for host, period, _, estimate in rows:
        assert estimate == pytest.approx(len(set(peers[host, period])), rel=0.04)


def test_quantile_estimates_are_input_values_within_rank_error(spark, traffic):
    values = defaultdict(list)
    for row in traffic:
        for measure in ("bytes", "packets", "duration_ms"):
            if row[measure] is not None:
                values[row["protocol"] or "UNKNOWN", measure].append(row[measure])
    rows = to_sorted_rows(
        sketches.estimate_flow_quantiles(make_records_df(spark, traffic))
    )
    assert {row[:2]: row[2] for row in rows} == {
        key: len(group) for key, group in values.items()
    }
    for protocol, measure, count, *estimates in rows:
        sorted_values = sorted(values[protocol, measure])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.002) * count)
            max_rank = math.ceil((quantile + 0.002) * count)
            assert estimate in sorted_values[max(min_rank - 1, 0) : max_rank]


def test_reports_all_heavy_hitters_and_no_infrequent_conversations(spark, traffic):
    counts = Counter((row["src_ip"], row["dst_ip"]) for row in traffic)
    threshold = len(traffic) / 2000
    heavy_hitters_df = sketches.find_heavy_hitter_conversations(
        make_records_df(spark, traffic).repartition(2)
    )
    estimates = {
        (src_ip, dst_ip): estimate
        for src_ip, dst_ip, estimate in to_sorted_rows(heavy_hitters_df)
    }
    assert (
        estimates.keys()
        >= {pair for pair, count in counts.items() if count > threshold}
        > set()
    )
    for pair, estimate in estimates.items():
        assert threshold / 2 <= counts[pair] <= estimate <= counts[pair] + threshold / 2


def test_sample_keeps_large_flows_and_estimates_bytes_without_bias(spark, traffic):
    sizes = {row["record_id"]: row["bytes"] for row in traffic if row["bytes"]}
    sample_df = sketches.sample_flows_by_size(make_records_df(spark, traffic))
    estimates = dict(to_sorted_rows(sample_df.select("record_id", "estimated_bytes")))
    probabilities = [min(size / 100000, 1) for size in sizes.values()]
    stddev = math.sqrt(sum(p * (1 - p) for p in probabilities))
    assert (
        sample_df.count()
        == len(estimates)
        == pytest.approx(sum(probabilities), abs=4 * stddev)
    )
    assert sum(estimates.values()) == pytest.approx(
        sum(sizes.values()), abs=4 * stddev * 100000
    )
    assert (
        sizes.keys()
        >= estimates.keys()
        >= {record_id for record_id, size in sizes.items() if size >= 100000}
    )
    assert_tables_equal(
        sketches.sample_flows_by_size(make_records_df(spark, traffic[::-1])), sample_df
    )
