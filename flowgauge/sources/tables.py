"""Readers for the site's Parquet tables, stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowgauge import schemas
from flowgauge.operators.parsing import parse_flows
from flowgauge.settings import DEFAULT_SITE, Site
from flowgauge.storage import literal_path

TABLES = {
    "flow_lines": schemas.LINES,
    "flow_records": schemas.FLOW_RECORDS,
    "stored_features": schemas.FEATURE_TABLE,
    "ledger_lines": {"line_no": "bigint", "value": "string"},
    "log_files": {
        "filename": "string",
        "is_file": "boolean",
        "modified_at": "timestamp_ntz",
    },
    "networks": {
        "network_id": "bigint",
        "cidr": "string",
        "network_name": "string",
        "monitored": "boolean",
    },
    "host_roles": {"host_ip": "string", "host_role": "string"},
    "incidents": {
        "incident_id": "bigint",
        "host_ip": "string",
        "begin_ts": "timestamp_ntz",
        "end_ts": "timestamp_ntz",
        "kind": "string",
        "note": "string",
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Column names are lowercase on disk."""
    schema = TABLES[name]
    path = literal_path(f"{data_dir}/{name}.parquet")
    return spark.read.schema(schemas.to_ddl(schema).lower()).parquet(path).toDF(*schema)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log lines, repartitioning if needed to parallelize parsing.

    Log text compresses so well that a few input splits can take minutes to parse. The lines are
    shuffled only when the scan would leave cores idle, which never happens for large tables.
    """
    lines_df = read_table(spark, data_dir, "flow_lines")
    cores = spark.sparkContext.defaultParallelism
    return (
        lines_df.repartition(cores)
        if 2 * lines_df.rdd.getNumPartitions() <= cores
        else lines_df
    )


def read_flows(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE, strict: bool = False
) -> DataFrame:
    """Read all logs and parse the valid lines for monitored hosts into typed flows."""
    return parse_flows(read_lines(spark, data_dir), site, strict)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flow records already decoded by a collector."""
    return read_table(spark, data_dir, "flow_records")


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature table written by previous runs."""
    return read_table(spark, data_dir, "stored_features")
