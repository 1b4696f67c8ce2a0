"""Tests that IP pseudonymization preserves only shared prefixes. All keys are dummy values."""

from __future__ import annotations

import random
import re
from ipaddress import IPv4Address
from itertools import combinations

from flowgauge.operators.anonymizing import anonymize_records
from tests.building import INNER, flow, make_records_df


def collect_pseudonyms(spark, addresses, key="first key"):
    flows_df = make_records_df(spark, (flow(address, address) for address in addresses))
    rows = anonymize_records(flows_df, key).orderBy("record_id").collect()
    assert all(row.src_alias == row.dst_alias for row in rows)
    return [row.src_alias for row in rows]


def test_pseudonyms_preserve_common_prefix_length(spark):
    rng = random.Random(0)
    ip_ints = [rng.getrandbits(32) for _ in range(500)] + [0, 2**32 - 1]
    ip_ints += [ip_ints[0] ^ (1 << bit) for bit in range(32)]
    addresses = [str(IPv4Address(ip_int)) for ip_int in ip_ints]
    alias_ints = [
        int(IPv4Address(alias)) for alias in collect_pseudonyms(spark, addresses)
    ]
    pairs = list(zip(ip_ints, alias_ints, strict=True))
    for (left_ip, left_alias), (right_ip, right_alias) in combinations(pairs, 2):
        assert (left_ip ^ right_ip).bit_length() == (
            left_alias ^ right_alias
        ).bit_length()
    for bit in range(24):
        n_flipped = sum((ip_int ^ alias) >> bit & 1 for ip_int, alias in pairs)
        assert 0.35 < n_flipped / len(pairs) < 0.65


def test_hashes_non_ipv4_addresses_and_varies_pseudonyms_by_key(spark):
    addresses = ["10.0.0.1", "010.000.0.001", "10.0.0.256", "fe80::1", ""]
    first = collect_pseudonyms(spark, addresses)
    second = collect_pseudonyms(spark, addresses, "second key")
    assert first[0] == first[1] and len(set(first + second)) == 8
    assert all(re.fullmatch("[0-9a-f]{32}", alias) for alias in first[2:])


def test_deduplicates_records_and_preserves_monitored_flags(spark):
    (row,) = anonymize_records(
        make_records_df(spark, [flow(record_id=1, bytes=None)] * 2), "key"
    ).collect()
    assert (row.src_monitored, row.dst_monitored, row.bytes) == (True, False, None)
    assert INNER not in row
