"""Builders for small test inputs. All traffic in the tests is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flowgauge import schemas
from flowgauge.sources.tables import TABLES

NOON = datetime(2024, 2, 27, 12)
INNER, OUTER = "10.202.113.1", "198.51.100.7"

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def flow(src_ip: str = INNER, dst_ip: str = OUTER, at: float = 0, **changes) -> dict:
    """Build a decoded flow record that starts ``at`` seconds after noon."""
    return {
        "filename": "nfcapd.core.202402271200.dat",
        "start_ts": NOON + timedelta(seconds=at),
        "duration_ms": 100,
        "protocol": "TCP",
        "src_ip": src_ip,
        "src_port": "40000",
        "dst_ip": dst_ip,
        "dst_port": "443",
        "packets": 5,
        "bytes": 500,
        "flows": 1,
    } | changes


def log_line(
    start: str = "2014-06-06 12:30:01.000",
    duration: str = "0.500",
    ends: str = f"{INNER}:40001 ->  {OUTER}:80",
    counts: str = "5   500   1",
) -> str:
    """Build a raw log line for a TCP flow."""
    return f"{start}   {duration} TCP   {ends}    {counts}"


def feature_row(**changes) -> dict:
    """Build a stored feature row, with all features zero unless overridden by ``changes``."""
    key = {"filename": "nfcapd.1", "keyIp": INNER, "tstamp": "2024-02-27-12:00"}
    return key | dict.fromkeys(schemas.FEATURES, 0) | changes


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named site table's schema. ``record_id`` defaults to the row index."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[name].items()}
    )
    return pa.Table.from_pylist(
        [{"record_id": i, **row} for i, row in enumerate(rows)], schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the named site table's schema."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), schemas.to_ddl(TABLES[name])
    )


def make_records_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame of decoded flow records."""
    return table(spark, "flow_records", rows)


def lines(
    spark: SparkSession, values: Iterable[str], filename: str = "nfcapd.1"
) -> DataFrame:
    """Build a DataFrame of raw lines from a single log file."""
    return table(
        spark,
        "flow_lines",
        ({"filename": filename, "value": value} for value in values),
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all site tables as Parquet; omitted tables are written empty."""
    for name in TABLES:
        arrow_table = make_arrow_table(name, tables.get(name, ()))
        arrow_table = arrow_table.rename_columns(
            [column.lower() for column in arrow_table.column_names]
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_logs(log_dir: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write text log files under ``log_dir``."""
    for name, values in files.items():
        path = log_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{value}\n" for value in values), encoding="utf-8")
    return str(log_dir)
