"""Data quality and maintenance plans for logs, decoded records and stored features."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring

from flowgauge.operators import history, quality
from flowgauge.operators.anonymizing import anonymize_records
from flowgauge.settings import DEFAULT_SITE, Site
from flowgauge.sources.tables import read_features, read_lines, read_records
from flowgauge.storage import write_table

log = logging.getLogger(__name__)

EXPORT_KEY_ENV_VAR = "FLOWGAUGE_EXPORT_KEY"
_DEMO_EXPORT_KEY = "for trials only"


def log_file_quality(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Report line and reject counts per log file, and whether it matches its declared length."""
    return quality.log_file_quality(read_lines(spark, data_dir), site)


def unit_scaled_counts(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Report how much the default M and G multipliers undercount each log file's traffic."""
    return quality.unit_scaled_counts(read_lines(spark, data_dir), site)


def late_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flow arrival delays, which determine how long a minute's features stay incomplete."""
    return quality.build_late_flow_report(read_records(spark, data_dir))


def duplicate_flow_removal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate decoded records that were sent or loaded more than once, and write the result."""
    return write_table(quality.deduplicate_flows(read_records(spark, data_dir)), output)


def feature_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored feature rows that violate an invariant."""
    return quality.audit_features(read_features(spark, data_dir))


def hourly_feature_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up the stored features by host and hour, and write them partitioned by day."""
    hourly = history.compute_hourly_rollup(read_features(spark, data_dir))
    day = substring("hour_label", 1, len("yyyy-MM-dd"))
    return write_table(
        hourly.withColumn("day", day), output, partition_by=["day"]
    ).drop("day")


def dense_host_series(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Build gap-filled minute series per monitored host and hour for time-series algorithms."""
    return history.dense_host_series(read_features(spark, data_dir), site)


def anonymized_flow_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    key: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Write the decoded records with pseudonymised addresses, preserving the subnet structure.

    ``key`` defaults to ``$FLOWGAUGE_EXPORT_KEY``. If neither is set, a public demo key is used and
    a warning is logged, because anyone can recover the original addresses from such an export.
    """
    key = key or os.environ.get(EXPORT_KEY_ENV_VAR)
    if not key:
        log.warning(
            "%s is not set, so this export is not safe to share", EXPORT_KEY_ENV_VAR
        )
    anonymized = anonymize_records(
        read_records(spark, data_dir), key or _DEMO_EXPORT_KEY, site
    )
    return write_table(anonymized, output)
