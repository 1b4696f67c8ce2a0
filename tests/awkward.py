"""Synthetic tables with a high proportion of edge cases.

Values are sampled from small pools at and around the jobs' thresholds, so ties and exact boundary
values are frequent. A third of the records belong to one connection to simulate skew. Some log
and ledger lines are deliberately malformed.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

from flowgauge import schemas
from flowgauge.models import distributions
from flowgauge.operators import skew
from tests.building import INNER, NOON, OUTER, feature_row, flow, write_tables

INNER_HOSTS = [f"10.202.113.{n}" for n in range(1, 9)] + [
    f"240.59.67.{n}" for n in range(1, 9)
]
OUTER_HOSTS = [f"198.51.{n % 3 + 100}.{n}" for n in range(1, 40)]
EDGE_CASE_HOSTS = [
    "2001:db8::1",
    "10.159.67.4",
    "010.202.113.001",
    "10.202.113.300",
    "59.67.",
    "",
    "ö",
]
PORTS = [
    "22",
    "445",
    "3389",
    "53",
    "80",
    "0080",
    "443",
    "1023",
    "1024",
    "40000",
    "8.0",
    "0",
    None,
]

# Covers midnight rollover, New York's DST gap, and both sides of the Unix epoch.
BASE_TIMESTAMPS = [
    NOON,
    datetime(2024, 2, 26, 23, 55),
    datetime(2024, 2, 28, 23, 55),
    datetime(2024, 3, 10, 2, 25),
    datetime(1969, 12, 31, 23, 55),
]

LOG_NAMES = [
    "nfcapd.202402282355.txt",
    "nfcapd.202402290007 (1).txt",
    "nfcapd.202403100230",
    "nfcapd.202402301200.txt",
    "nfcapd_it's+50%",
    "nfcapd.2024030112001.txt",
    "nfcapd..txt",
]


@contextmanager
def everything_hot() -> Iterator[None]:
    """Temporarily lower the hot-key thresholds to a few rows."""
    with patch.object(skew, "ROWS_PER_SHARD", 4), patch.object(
        distributions, "COMMON_VALUES", 40
    ):
        yield


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    """Write a full set of edge-case tables to ``data_dir``."""
    rng = random.Random(seed)
    write_tables(
        data_dir,
        flow_lines=_lines(rng),
        flow_records=_records(rng),
        stored_features=_make_feature_rows(rng),
        ledger_lines=_make_ledger_rows(),
        log_files=_make_listing_rows(),
        networks=_make_network_rows(),
        host_roles=[
            {"host_ip": host, "host_role": rng.choice("ab")} for host in INNER_HOSTS
        ],
        incidents=_make_incident_rows(rng),
    )


def _random_host(rng: random.Random) -> str:
    return rng.choice(
        rng.choices([INNER_HOSTS, OUTER_HOSTS, EDGE_CASE_HOSTS], [5, 4, 1])[0]
    )


def _random_timestamp(rng: random.Random) -> datetime:
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
    return (
        rng.choice(BASE_TIMESTAMPS) + timedelta(seconds=5 * rng.randrange(150)) + jitter
    )


def _records(rng: random.Random) -> list[dict]:
    choice = rng.choice
    rows = [
        flow(
            _random_host(rng),
            _random_host(rng),
            filename=choice(LOG_NAMES),
            start_ts=_random_timestamp(rng),
            duration_ms=choice([-5000, 0, 1, 1000, 1001, 5000, 60000, 185000]),
            protocol=choice(["TCP", "TCP", "TCP", "UDP", "tcp", "UNKNOWN", None]),
            src_port=choice(PORTS),
            dst_port=choice(PORTS),
            packets=choice([None, -1, 0, 1, 3, 4, 5, 10]),
            bytes=choice(
                [None, -1, 0, 99, 100, 499, 500, 1000, 5000, 10**6, 10**7, 2**33]
            ),
            flows=choice([None, 1, 2]),
        )
        for _ in range(1500)
    ]
    hot_endpoints = [(INNER, "40000"), (OUTER, "443")]
    for row in rows[:600]:
        src, dst = (
            rng.choices(hot_endpoints, [4, 1], k=2) if choice([0, 1]) else hot_endpoints
        )
        row.update(
            zip(("src_ip", "src_port", "dst_ip", "dst_port"), src + dst, strict=True)
        )
    rows += _make_attack_flows(rng)
    rows += [flow(duration_ms=86_400_000), flow(duration_ms=86_400_001)]
    resent_rows = [
        row | {"filename": choice(LOG_NAMES), "flows": 3}
        for row in rng.sample(rows, 80)
    ]
    rows = rng.sample(rows + resent_rows, len(rows + resent_rows))
    rows_with_ids = [
        row | {"record_id": record_id} for record_id, row in enumerate(rows)
    ]
    return rows_with_ids + rng.choices(rows_with_ids, k=120)


def _make_attack_flows(rng: random.Random) -> list[dict]:
    """Generate flows for each attack pattern, both at and just below its detection threshold."""
    rows = []
    for i, num_targets in enumerate((19, 20, 29, 30, 35)):
        scanner = f"203.0.113.{i}"
        rows += [
            flow(scanner, host, rng.randrange(9), packets=1)
            for host in OUTER_HOSTS[:num_targets]
        ]
        rows += [
            flow(scanner, INNER, 9000, packets=3, dst_port=f"{n}000")
            for n in range(num_targets)
        ]
    for minute, num_sources in enumerate((15, 20, 14, 16, 0, 15)):
        attackers = rng.sample(OUTER_HOSTS, num_sources)
        rows += [
            flow(host, "240.59.67.99", 60 * minute, packets=2) for host in attackers
        ]
    beacon_intervals = (
        [60] * 8,
        [60] * 9,
        [60] * 6 + [54, 66, 7, 300],
        [60] * 7 + [53, 67, 7],
        [10] * 12,
    )
    for i, intervals in enumerate(beacon_intervals):
        offsets = (sum(intervals[:count]) for count in range(len(intervals) + 1))
        rows += [flow("10.202.113.77", f"192.0.2.{i}", offset) for offset in offsets]
    for minute in range(45):
        rows.append(
            flow("10.202.113.88", at=60 * minute, bytes=rng.choice([50] * 5 + [60, 61]))
        )
    return rows


def _lines(rng: random.Random) -> list[dict]:
    def sample_value(valid: list[str], malformed: list[str]) -> str:
        return rng.choice(malformed if rng.random() < 0.08 else valid)

    def make_endpoint() -> str:
        host = rng.choice([*INNER_HOSTS[:2], "240.59.67.1", OUTER, 'a,"b"'])
        malformed = [host, f"{host}:", ":80", f"{host}:1:2", "::1"]
        return sample_value([f"{host}:80", f"{host}:8.0"], malformed)

    def make_count() -> str:
        return sample_value(
            [
                "0",
                "99",
                "100",
                "499",
                "500",
                "999",
                "1000",
                "007",
                "1.9 M",
                "2.1G",
                "2048.0   G",
            ],
            [
                "1.5",
                "-1",
                "+1",
                "n/a",
                "4.4 K",
                "1 M M",
                "9" * 17 + " G",
                "9" * 19,
                "1e3",
                "٣",
                "",
            ],
        )

    def make_flow_line() -> str:
        fields = [
            sample_value(
                ["2024-02-28", "2024-03-10"],
                ["2024-02-30", "2024-2-28", "9999-12-31", "M"],
            ),
            sample_value(
                ["23:59:59.500", "02:30:00"],
                ["24:00:00", "12:00:60", "12:00", "00:00:00.1234567"],
            ),
            sample_value(
                ["0", "0.4994", "0.4995", "1.000", "1.001"],
                ["-1", "1,5", "9" * 12, "1 M", "1e2"],
            ),
            sample_value(["TCP", "UDP"], ["G", "größe", "a->b"]),
            make_endpoint(),
            sample_value(["->"], ["", "<->", "-> ->", "-> M"]),
            make_endpoint(),
            make_count(),
            make_count(),
            sample_value(["1"], ["", "?", "2 M", "1 1", "->"]),
        ]
        return sample_value([""], ["  "]) + sample_value([" ", "   "], ["\t", ""]).join(
            fields
        )

    rows = [
        (rng.choice([*LOG_NAMES, "NFCAPD.1", "a"]), make_flow_line())
        for _ in range(1500)
    ]
    rows += [
        (LOG_NAMES[0], value)
        for value in ("", "   ", "Date flow start", "Summary: 59.67.")
    ]
    rows += [
        (LOG_NAMES[1], f"Summary: total flows: {n}, ...") for n in (3, 4, "9" * 19)
    ]
    rows += [
        ("nfcapd.0", "no monitored traffic"),
        ("nfcapd.0", "Summary: total flows: 1"),
    ]
    return [{"filename": name, "value": value} for name, value in rows + rows[:50]]


def _make_feature_rows(rng: random.Random) -> list[dict]:
    choice = rng.choice
    valid_labels = [
        "2024-02-27-12:00",
        "2024-02-27-12:59",
        "2024-02-27-13:00",
        "2024-03-10-02:30",
    ]
    filenames = [
        *LOG_NAMES[:4],
        "nfcapd.0",
        "nfcapd.gone",
        "nfcapd.old",
        "by/hand: 1",
        "",
    ]
    invalid_labels = [
        "2024-13-28-00:00",
        "2024-02-30-00:00",
        "2024-02-27 12:00",
        "2024-2-7-1:00",
        "",
    ]
    rows = [
        feature_row(
            filename=choice(filenames),
            keyIp=_random_host(rng),
            tstamp=choice(invalid_labels if rng.random() < 0.1 else valid_labels),
            **{
                name: choice([0, 0, 1, 2, 60, 61, 10**12])
                for name in list(schemas.FEATURES)[1:]
            },
        )
        for _ in range(300)
    ]
    edge_cases = [
        {"bBytes": -61},
        {"Favgduration": math.nan},
        {"stdLenFqsm": math.inf},
        {},
    ]
    rows += [row | {"tstamp": "2024-02-28-00:00"} for row in rows[:40]]
    return (
        rows
        + rows[:20]
        + [feature_row(filename=f"x{n}", **v) for n, v in enumerate(edge_cases)]
    )


def _make_ledger_rows() -> list[dict]:
    values = [
        f"2024-02-29 00:01:00 > file # {LOG_NAMES[0]} # done within 12 second(s).",
        "",
        f"2024-02-30 00:01:00 > file #   {LOG_NAMES[0]}",
        "2024-03-10 02:30:00 > file # nfcapd.gone # within 1234567890123456789 second(s).",
        "no mark here",
        "2024-02-29 00:01:00 > file #  # no name",
        f"by hand #{LOG_NAMES[1].upper()}# within 3 second(s). ",
        "#nfcapd.202402282340#nfcapd.202403100230#",
    ]
    return [
        {"line_no": line_no, "value": value} for line_no, value in enumerate(values)
    ]


def _make_listing_rows() -> list[dict]:
    names = [*LOG_NAMES, "nfcapd.0", "nfcapd.empty", "nfcapd.dir", "a"]
    return [
        {"filename": n, "is_file": n != "nfcapd.dir", "modified_at": NOON}
        for n in names
    ]


def _make_network_rows() -> list[dict]:
    cidr_blocks = [
        *(
            "0.0.0.0/0",
            "224.0.0.0/3",
            "10.0.0.0/8",
            "10.202.113.77/24",
            "10.202.113.0/24",
        ),
        *("10.202.113.4/30", "10.202.113.5/32", "198.51.100.0/23", "198.051.102.0/28"),
        *(
            "10.202.113.1/33",
            "10.300.0.0/16",
            "10.202.113.2",
            "2001:db8::/32",
            "",
            None,
        ),
    ]
    return [
        {
            "network_id": 100 - i,
            "cidr": cidr,
            "network_name": f"net-{i // 2}" if i % 4 else None,
            "monitored": (False, True, None)[i % 3],
        }
        for i, cidr in enumerate(cidr_blocks)
    ]


def _make_incident_rows(rng: random.Random) -> list[dict]:
    rows = []
    for incident_id in range(40):
        begin_ts = _random_timestamp(rng)
        duration = rng.choice([None, -60, 0, 5, 300, 200_000])
        rows.append(
            {
                "incident_id": incident_id,
                "host_ip": rng.choice(
                    [INNER, INNER, None, "192.0.2.200", _random_host(rng)]
                ),
                "begin_ts": begin_ts,
                "end_ts": (
                    None if duration is None else begin_ts + timedelta(seconds=duration)
                ),
            }
        )
    return rows
