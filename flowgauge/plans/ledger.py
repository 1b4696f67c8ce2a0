"""Plans that maintain the processed-file ledger and reconcile it with logs and stored features."""

from __future__ import annotations

import time
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from flowgauge.functions.filenames import batch_tag, is_log_name
from flowgauge.operators import bookkeeping
from flowgauge.settings import DEFAULT_SITE, Site
from flowgauge.sources.ledger import Ledger, parse_text_ledger
from flowgauge.sources.logs import LogTable, iter_filenames
from flowgauge.sources.tables import read_features, read_table
from flowgauge.storage import checkpoint, new_work_dir

_ENTRIES_PER_WRITE = 100_000


def ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text ledger from previous runs into a typed table."""
    return parse_text_ledger(read_table(spark, data_dir, "ledger_lines"))


def processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct committed files."""
    return bookkeeping.get_processed_files(ledger_entries(spark, data_dir))


def ledger_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append uncommitted log files to the ledger at ``output`` and return all processed files."""
    start_time = time.monotonic()
    ledger = Ledger(
        spark, output or new_work_dir(spark, "ledger"), ledger_entries(spark, data_dir)
    )
    new_files = checkpoint(
        bookkeeping.get_uncommitted_files(
            _read_log_filenames(spark, data_dir), ledger.entries()
        )
    )
    for filenames in batched(iter_filenames(new_files), _ENTRIES_PER_WRITE):
        ledger.record(filenames, int(time.monotonic() - start_time))
    return bookkeeping.summarise_ledger(ledger.entries(), new_files)


def unprocessed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of uncommitted log files."""
    lines = read_table(spark, data_dir, "flow_lines").filter(is_log_name())
    return bookkeeping.filter_uncommitted_rows(lines, ledger_entries(spark, data_dir))


def committed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a consistent view of the stored features, excluding rows from uncommitted files."""
    return bookkeeping.filter_committed_rows(
        read_features(spark, data_dir), ledger_entries(spark, data_dir)
    )


def pending_files(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the backlog of uncommitted log files, with the amount of data to process in each."""
    return bookkeeping.pending_files(
        read_table(spark, data_dir, "log_files"),
        ledger_entries(spark, data_dir),
        read_table(spark, data_dir, "flow_lines"),
        site,
    )


def file_state_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what a restart would reprocess and what it would permanently delete."""
    return bookkeeping.reconcile_files(
        read_table(spark, data_dir, "log_files"),
        ledger_entries(spark, data_dir),
        read_features(spark, data_dir),
    )


def missing_capture_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collector outages so that missing logs are not mistaken for idle hosts."""
    committed_files = ledger_entries(spark, data_dir).select("filename")
    existing_files = read_table(spark, data_dir, "flow_lines").select("filename")
    return bookkeeping.missing_capture_slots(committed_files.union(existing_files))


def batch_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch tag under which each log file's text output is stored."""
    return _read_log_filenames(spark, data_dir).withColumn("batch", batch_tag())


def _read_log_filenames(spark: SparkSession, data_dir: str) -> DataFrame:
    return LogTable(read_table(spark, data_dir, "flow_lines")).filenames()
