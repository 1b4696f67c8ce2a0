"""Column names and types of the tables that the library reads and writes.

A schema is a mapping from column name to Spark SQL type, in column order.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

Schema = Mapping[str, str]

LINES = {"filename": "string", "value": "string"}

FLOWS = {
    "filename": "string",
    "start_ts": "timestamp_ntz",
    "duration_ms": "bigint",
    "protocol": "string",
    "src_ip": "string",
    "src_port": "string",
    "dst_ip": "string",
    "dst_port": "string",
    "packets": "bigint",
    "bytes": "bigint",
    "flows": "bigint",
}

FLOW_RECORDS = {"record_id": "bigint", **FLOWS}

# Deduplication key: records matching on these columns are the same flow, regardless of source file.
FLOW_IDENTITY = tuple(name for name in FLOWS if name not in ("filename", "flows"))

REJECTS = {**LINES, "reason": "string"}

# The 32 features, spelled and ordered as downstream consumers expect them.
FEATURES = {
    "fPackets": "bigint",
    "fBytes": "bigint",
    "bPackets": "bigint",
    "bBytes": "bigint",
    "minFpktLen": "bigint",
    "maxFpktLen": "bigint",
    "meanLenFsm": "bigint",
    "stdLenFqsm": "double",
    "minBpktLen": "bigint",
    "maxBpktLn": "bigint",
    "meanLenBsm": "bigint",
    "stdLenBqsm": "double",
    "Ftotalduration": "double",
    "Favgduration": "double",
    "FcountdurationMore1": "bigint",
    "FcountdurationLess1": "bigint",
    "Btotalduration": "double",
    "Bavgduration": "double",
    "BcountdurationMore1": "bigint",
    "BcountdurationLess1": "bigint",
    "fLess100": "bigint",
    "bLess100": "bigint",
    "fLess500": "bigint",
    "bLess500": "bigint",
    "fLess1000": "bigint",
    "bLess1000": "bigint",
    "fBig1000": "bigint",
    "bBig1000": "bigint",
    "FavePktPerSecond": "bigint",
    "BavePktPerSecond": "bigint",
    "InnerOneToMulty": "bigint",
    "OutOneToMulty": "bigint",
}

FEATURE_KEY = {"filename": "string", "keyIp": "string", "tstamp": "string"}
FEATURE_TABLE = {**FEATURE_KEY, **FEATURES}
FEATURE_LINE = {
    name: dtype for name, dtype in FEATURE_TABLE.items() if name != "filename"
}


class DirectionColumns(NamedTuple):
    """Column names of the 16 features for one traffic direction. Sizes are in bytes per flow."""

    flows: str
    packets: str
    bytes: str
    byte_rate: str
    min_size: str
    max_size: str
    mean_size: str
    size_deviation: str
    size_buckets: tuple[str, str, str, str]
    total_seconds: str
    mean_seconds: str
    long_flows: str
    short_flows: str


SENT = DirectionColumns(
    flows="InnerOneToMulty",
    packets="fPackets",
    bytes="fBytes",
    byte_rate="FavePktPerSecond",
    min_size="minFpktLen",
    max_size="maxFpktLen",
    mean_size="meanLenFsm",
    size_deviation="stdLenFqsm",
    size_buckets=("fLess100", "fLess500", "fLess1000", "fBig1000"),
    total_seconds="Ftotalduration",
    mean_seconds="Favgduration",
    long_flows="FcountdurationMore1",
    short_flows="FcountdurationLess1",
)

RECEIVED = DirectionColumns(
    flows="OutOneToMulty",
    packets="bPackets",
    bytes="bBytes",
    byte_rate="BavePktPerSecond",
    min_size="minBpktLen",
    max_size="maxBpktLn",
    mean_size="meanLenBsm",
    size_deviation="stdLenBqsm",
    size_buckets=("bLess100", "bLess500", "bLess1000", "bBig1000"),
    total_seconds="Btotalduration",
    mean_seconds="Bavgduration",
    long_flows="BcountdurationMore1",
    short_flows="BcountdurationLess1",
)

DIRECTIONS = (SENT, RECEIVED)


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
