"""Alert triage: merge detector alerts into cases and match them to incident tickets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    isnull,
    lit,
    sort_array,
    when,
)

from flowgauge.functions import clock
from flowgauge.operators import detection
from flowgauge.operators.connections import assign_run_ids
from flowgauge.settings import DEFAULT_SITE, Site


def generate_alerts(records: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Union detector findings into alerts with ``kind``, ``host_ip``, ``first_ts`` and ``last_ts``.

    ``host_ip`` is the host a ticket would reference: the victim for floods, otherwise the suspect.
    """

    def build_alert_columns(
        kind: Column,
        host_col: str,
        first_col: str,
        last_col: str,
        end_offset_micros: int = 0,
    ) -> list[Column]:
        first_ts, last_ts = (
            col(name).cast("timestamp_ntz") for name in (first_col, last_col)
        )
        return [
            kind,
            col(host_col),
            first_ts,
            clock.micros_to_timestamp(
                clock.timestamp_to_micros(last_ts) + end_offset_micros
            ),
        ]

    findings = [
        detection.detect_scans(records).select(
            build_alert_columns(
                col("kind"),
                "src_ip",
                "window_start",
                "window_start",
                clock.FIVE_MINUTES,
            )
        ),
        detection.detect_floods(records).select(
            build_alert_columns(
                lit("flood"), "victim_ip", "first_minute", "last_minute", clock.MINUTE
            )
        ),
        detection.detect_beaconing(records, site).select(
            build_alert_columns(lit("beacon"), "dst_ip", "first_ts", "last_ts")
        ),
        detection.detect_asymmetric_uploads(records, site).select(
            build_alert_columns(
                lit("exfiltration"), "outer_ip", "flow_date", "flow_date", clock.DAY
            )
        ),
    ]
    return reduce(DataFrame.union, findings).toDF(
        "kind", "host_ip", "first_ts", "last_ts"
    )


def merge_into_cases(alerts: DataFrame) -> DataFrame:
    """Merge each host's transitively overlapping alerts into cases. Span bounds are inclusive.

    Spans are merged per host and start minute first, then per host, so no single task has to
    sort all of a host's alerts.
    """
    spans = alerts.groupBy(
        "host_ip",
        clock.timestamp_to_micros("first_ts").alias("start"),
        clock.timestamp_to_micros("last_ts").alias("end"),
    ).agg(count("*").alias("alerts"), collect_set("kind").alias("kinds"))
    spans_by_minute = spans.withColumn(
        "minute", clock.floor_to_window("start", clock.MINUTE)
    )
    return _merge_overlapping_spans(
        _merge_overlapping_spans(spans_by_minute, ["host_ip", "minute"]), ["host_ip"]
    ).select(
        "host_ip",
        clock.micros_to_timestamp("start").alias("case_start"),
        clock.micros_to_timestamp("end").alias("case_end"),
        "alerts",
        "kinds",
    )


def match_tickets(cases: DataFrame, incidents: DataFrame) -> DataFrame:
    """Full outer join cases to tickets on host and time overlap. Open tickets have no end time.

    ``outcome`` is ``confirmed`` for a match, ``unticketed`` for a case without a ticket, and
    ``missed`` for a ticket without a case.
    """
    tickets = incidents.select(
        "incident_id", col("host_ip").alias("named"), "begin_ts", "end_ts"
    )
    join_condition = (
        (col("named") == col("host_ip"))
        & (col("begin_ts") <= col("case_end"))
        & (isnull("end_ts") | (col("end_ts") >= col("case_start")))
    )
    outcome = (
        when(isnull("incident_id"), "unticketed")
        .when(isnull("case_start"), "missed")
        .otherwise("confirmed")
    )
    return (
        cases.join(tickets, join_condition, "full")
        .withColumn("host_ip", coalesce("host_ip", "named"))
        .select(*cases.columns, "incident_id", outcome.alias("outcome"))
    )


def _merge_overlapping_spans(spans: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return (
        assign_run_ids(spans, group_cols, max_gap=0)
        .groupBy(*group_cols, "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("alerts").alias("alerts"),
            sort_array(array_distinct(flatten(collect_set("kinds")))).alias("kinds"),
        )
    )
