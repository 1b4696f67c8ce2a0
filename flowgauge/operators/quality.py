"""Data quality checks for logs, decoded records and stored features."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    regexp_extract,
    trim,
    try_sum,
    when,
)

from flowgauge import schemas
from flowgauge.functions import clock, tokens
from flowgauge.functions.addresses import is_monitored
from flowgauge.functions.filenames import capture_time, is_log_name
from flowgauge.functions.numbers import (
    all_of,
    any_of,
    div,
    narrow,
    sum_of,
    wide,
    wide_total,
)
from flowgauge.functions.rows import pushdown_barrier, explode_records, record
from flowgauge.operators.parsing import validate_lines, filter_monitored_lines
from flowgauge.operators.skew import with_cumulative_count
from flowgauge.settings import DECIMAL_UNITS, DEFAULT_SITE, Site
from flowgauge.storage import checkpoint

# Prefixes of the header and summary lines in a flow log.
HEADER_PREFIX = "Date flow start"
SUMMARY_PREFIX = "Summary:"
DECLARED_FLOWS_PATTERN = r"\ASummary: total flows: (\d{1,18})(?!\d)"


def log_file_quality(lines: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Count lines per log file and check completeness against the flow totals in its summaries."""
    line = col("line")
    is_summary = line.startswith(SUMMARY_PREFIX)
    is_body = ~(is_summary | line.startswith(HEADER_PREFIX) | (trim(line) == ""))
    declared_flows = when(
        is_summary, regexp_extract(line, DECLARED_FLOWS_PATTERN, 1).try_cast("bigint")
    )
    is_monitored_line = col("monitored")
    logs_df = lines.filter(is_log_name()).withColumnRenamed("value", "line")
    logs_df = logs_df.withColumn("monitored", is_monitored(line, site))
    return (
        validate_lines(logs_df.withColumn("value", when(is_monitored_line, line)), site)
        .groupBy("filename")
        .agg(
            F.count("*").alias("line_count"),
            count_if(is_body).alias("body_count"),
            count_if(is_monitored_line).alias("monitored_count"),
            count_if(is_monitored_line & isnull("reason")).alias("valid_count"),
            count_if(is_monitored_line & isnotnull("reason")).alias("rejected_count"),
            try_sum(declared_flows).alias("declared_flows"),
        )
        .withColumn("complete", col("declared_flows").eqNullSafe(col("body_count")))
    )


def unit_scaled_counts(
    lines: DataFrame,
    site: Site = DEFAULT_SITE,
    decimal_units: Mapping[str, int] = DECIMAL_UNITS,
) -> DataFrame:
    """Sum packets and bytes per log file using both the site's and decimal unit multipliers.

    The difference between the totals is the traffic that the site's multipliers undercount. A sum
    that overflows 64 bits is null.
    """

    def sum_decimal_counts(field: str) -> Column:
        col_name = f"decimal_{field}"
        return when(F.count(col_name) == F.count("*"), try_sum(col_name)).alias(
            col_name
        )

    raw_cols = {field: col(f"{field}_text") for field in ("packets", "bytes")}
    has_unit = any_of(
        text.endswith(suffix) for text in raw_cols.values() for suffix in site.units
    )
    return (
        validate_lines(filter_monitored_lines(lines, site), site)
        .filter(isnull("reason"))
        .withColumns(
            {
                f"decimal_{name}": tokens.parse_count(raw_cols[name], decimal_units)
                for name in raw_cols
            }
        )
        .groupBy("filename")
        .agg(
            F.count("*").alias("flow_count"),
            count_if(has_unit).alias("suffixed_flows"),
            *(try_sum(field).alias(field) for field in raw_cols),
            *(sum_decimal_counts(field) for field in raw_cols),
        )
    )


def build_late_flow_report(records: DataFrame) -> DataFrame:
    """Aggregate flows by arrival delay in minutes, with the cumulative share at each delay.

    The delay runs from a flow's end to the time its log file was opened, which is read from the
    filename. Records from files without a timestamp in their name are excluded.
    """
    per_file_df = records.groupBy(
        "filename", clock.flow_end_window(clock.MINUTE).alias("minute")
    ).agg(F.count("*").alias("flow_count"), wide_total("bytes").alias("bytes"))
    delay_minutes = greatest(div(col("opened") - col("minute"), clock.MINUTE), lit(0))
    per_delay_df = (
        per_file_df.withColumn("opened", pushdown_barrier(capture_time()))
        .filter(isnotnull("opened"))
        .groupBy(delay_minutes.alias("minutes_late"))
        .agg(
            F.sum("flow_count").alias("flow_count"),
            narrow(F.sum("bytes")).alias("bytes"),
            count_distinct("filename").alias("file_count"),
        )
    )
    return with_cumulative_count(
        checkpoint(per_delay_df), (), "minutes_late", "flow_count"
    ).select(
        *per_delay_df.columns, (col("running") / col("overall")).alias("arrived_share")
    )


def deduplicate_flows(records: DataFrame) -> DataFrame:
    """Deduplicate flows, keeping the lowest ``record_id`` and adding copy and file counts.

    Partial aggregation merges duplicates before each shuffle, so a flow costs at most one row per
    file however often it is repeated.
    """
    per_file_df = records.groupBy(*schemas.FLOW_IDENTITY, "filename").agg(
        F.min("record_id").alias("record_id"),
        min_by("flows", "record_id").alias("flows"),
        F.count("*").alias("copies"),
    )
    return (
        per_file_df.groupBy(*schemas.FLOW_IDENTITY)
        .agg(
            F.min("record_id").alias("record_id"),
            min_by("filename", "record_id").alias("filename"),
            min_by("flows", "record_id").alias("flows"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("file_count"),
        )
        .select(*schemas.FLOW_RECORDS, "copies", "file_count")
    )


def has_valid_features() -> Column:
    """Return a predicate that is true when no feature is negative, infinite or NaN."""
    double_cols = [
        name for name, dtype in schemas.FEATURES.items() if dtype == "double"
    ]
    # Spark orders NaN above infinity, so one comparison catches both.
    is_finite = all_of(col(name) < math.inf for name in double_cols)
    return is_finite & all_of(col(name) >= 0 for name in schemas.FEATURES)


def audit_features(features: DataFrame) -> DataFrame:
    """Count the rows that violate each data quality rule, per feature table key."""
    sent_checks, received_checks = (
        _invariant_violations(cols) for cols in schemas.DIRECTIONS
    )
    violation_counts = {
        "repeated_key": when(F.count("*") > 1, F.count("*")),
        "bad_minute": when(clock.parse_minute_label("tstamp").isNull(), F.count("*")),
        "negative": count_if(~has_valid_features()),
        **{
            rule: count_if(sent_checks[rule] | received_checks[rule])
            for rule in sent_checks
        },
    }
    rule_results = explode_records(
        *(record(rule_name=lit(rule), row_count=rule) for rule in violation_counts)
    )
    return (
        features.groupBy(*schemas.FEATURE_KEY)
        .agg(*(count.alias(rule) for rule, count in violation_counts.items()))
        .select(*schemas.FEATURE_KEY, rule_results)
        .filter(col("row_count") > 0)
    )


def _invariant_violations(cols: schemas.DirectionColumns) -> dict[str, Column]:
    flows = col(cols.flows)
    mean_size = col(cols.mean_size)
    return {
        "size_buckets": sum_of(map(wide, cols.size_buckets)) != flows,
        "duration_classes": wide(cols.long_flows) + wide(cols.short_flows) != flows,
        "size_order": ~mean_size.between(col(cols.min_size), col(cols.max_size)),
        "mean": (flows > 0) & (mean_size != div(cols.bytes, greatest(flows, lit(1)))),
        "rate": col(cols.byte_rate) != div(cols.bytes, 60),
    }
