"""Tracking of committed, pending and missing log files.

``ledger`` is any table whose ``filename`` column lists the committed files. It grows by one small
row per log file, and is only ever joined to other lists of filenames.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    posexplode,
    when,
)

from flowgauge.functions import clock
from flowgauge.functions.addresses import is_monitored
from flowgauge.functions.filenames import capture_time, is_log_name
from flowgauge.functions.numbers import div
from flowgauge.functions.rows import pushdown_barrier
from flowgauge.operators import skew
from flowgauge.settings import DEFAULT_SITE, Site
from flowgauge.storage import checkpoint_with_metrics

# Five levels with a fan-out of 64 cover every five-minute slot from year 1 to 9999.
_SPAN_PARTS, _SPAN_LEVELS = 64, 5


def get_processed_files(ledger: DataFrame) -> DataFrame:
    """Return the distinct committed filenames."""
    return ledger.select("filename").distinct()


def get_uncommitted_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows of ``files`` (one per file) that are not in the ledger.

    Uses an outer join because Catalyst would push an anti-join below the aggregation that produced
    ``files``, shuffling all of its input rows. Outer joins are not pushed down.
    """
    committed_files = get_processed_files(ledger).withColumn("listed", lit(True))
    return (
        files.join(committed_files, "filename", "left")
        .filter(isnull("listed"))
        .drop("listed")
    )


def filter_committed_rows(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows whose file is in the ledger."""
    files = df.select("filename").distinct()
    return filter_by_filenames(df, files.join(get_processed_files(ledger), "filename"))


def filter_uncommitted_rows(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows whose file is not in the ledger."""
    return filter_by_filenames(
        df, get_uncommitted_files(df.select("filename").distinct(), ledger)
    )


def filter_by_filenames(df: DataFrame, files: DataFrame) -> DataFrame:
    """Return the rows whose filename is in ``files``, which must contain distinct filenames.

    The filenames are counted and broadcast to avoid shuffling ``df``. If they exceed the broadcast
    limit, a salted join is used instead to spread the rows of large files across tasks.
    """
    # The alias avoids an ambiguous self-join when ``files`` derives from ``df``.
    filenames, file_count = checkpoint_with_metrics(
        files.select(col("filename").alias("filename")), count("*")
    )
    if file_count <= skew.MAX_BROADCAST_ROWS:
        return df.join(broadcast(filenames), "filename", "left_semi")
    return skew.salted_join(df, filenames, ["filename"], df.columns)


def summarise_ledger(ledger: DataFrame, new_files: DataFrame) -> DataFrame:
    """Return each file's ledger entry count, plus its timings if it is in ``new_files``."""
    is_new = bool_or(isnotnull("added"))
    return (
        ledger.join(
            new_files.select("filename", lit(True).alias("added")), "filename", "left"
        )
        .groupBy("filename")
        .agg(
            is_new.alias("is_new"),
            count("*").alias("entries"),
            *(
                when(is_new, F.max(name)).alias(name)
                for name in ("processed_at", "elapsed_s")
            ),
        )
    )


def pending_files(
    listing: DataFrame, ledger: DataFrame, lines: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return each uncommitted log file in the folder with its total and monitored line counts."""
    line_counts = lines.groupBy("filename").agg(
        count("*").alias("line_count"),
        count_if(is_monitored("value", site)).alias("monitored_count"),
    )
    backlog = get_uncommitted_files(_filter_log_files(listing), ledger).select(
        "filename", "modified_at"
    )
    return backlog.join(line_counts, "filename", "left").fillna(0)


def reconcile_files(
    listing: DataFrame, ledger: DataFrame, features: DataFrame
) -> DataFrame:
    """Return the state of every file found in the folder, the ledger or the feature table.

    A restart skips ``committed`` and ``committed_empty`` files, reprocesses ``interrupted`` files,
    processes ``pending`` files, and permanently deletes the rows of ``orphaned`` files.
    """

    def tag_source(df: DataFrame, source: str) -> DataFrame:
        return df.select("filename", lit(source).alias("place"))

    in_folder = bool_or(col("place") == "folder")
    in_ledger = bool_or(col("place") == "ledger")
    stored_rows = count_if(col("place") == "table")
    state = (
        when(in_ledger & (stored_rows > 0), "committed")
        .when(in_ledger, "committed_empty")
        .when(in_folder & (stored_rows > 0), "interrupted")
        .when(in_folder, "pending")
        .otherwise("orphaned")
    )
    return (
        tag_source(_filter_log_files(listing), "folder")
        .union(tag_source(ledger, "ledger"))
        .union(tag_source(features, "table"))
        .groupBy("filename")
        .agg(
            in_folder.alias("in_folder"),
            stored_rows.alias("stored_rows"),
            state.alias("file_state"),
        )
    )


def missing_capture_slots(files: DataFrame) -> DataFrame:
    """Find collector outages: consecutive five-minute slots with no log file in ``files``.

    To avoid a global sort, time is partitioned into nested spans with 64 children each. Every gap
    is detected exactly once, between two consecutive non-empty children of the same span.
    """
    slots = (
        files.filter(is_log_name())
        .select("filename")
        .distinct()
        .select(
            pushdown_barrier(
                clock.floor_to_window(capture_time(), clock.FIVE_MINUTES)
            ).alias("slot")
        )
        .filter(isnotnull("slot"))
    )
    slot_index = div(
        col("slot") - clock.datetime_to_micros(datetime.min), clock.FIVE_MINUTES
    )
    spans = array(
        *(div(slot_index, _SPAN_PARTS**level) for level in range(_SPAN_LEVELS))
    )
    sibling_window = Window.partitionBy("level", div("span", _SPAN_PARTS)).orderBy(
        "span"
    )
    return (
        slots.select("slot", posexplode(spans).alias("level", "span"))
        .groupBy("level", "span")
        .agg(F.min("slot").alias("found"), F.max("slot").alias("last"))
        .withColumn("expected", lag("last").over(sibling_window) + clock.FIVE_MINUTES)
        .filter(col("found") > col("expected"))
        .select(
            clock.micros_to_timestamp("expected").alias("gap_start"),
            clock.micros_to_timestamp("found").alias("gap_end"),
            div(col("found") - col("expected"), clock.FIVE_MINUTES).alias(
                "missing_slots"
            ),
        )
    )


def _filter_log_files(listing: DataFrame) -> DataFrame:
    return listing.filter(col("is_file") & is_log_name())
