"""Streaming ingestion and anomaly scoring of incoming log files."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flowgauge import schemas, storage
from flowgauge.ingest import IngestJob
from flowgauge.models.anomalies import score_against_baseline
from flowgauge.models.vectors import Moments, fit_scaling, select_training_rows
from flowgauge.operators.bookkeeping import get_uncommitted_files
from flowgauge.sinks import OnStored, ignore
from flowgauge.sinks.parquet_table import ParquetTable
from flowgauge.sources.logs import LogFolder, iter_filenames
from flowgauge.streaming.runner import POLL_SECONDS, run_stream

SCORES = {**schemas.FEATURE_KEY, "score": "double", "is_alert": "boolean"}


def watch_logs(job: IngestJob, checkpoint_dir: str, keep_polling: bool = False) -> None:
    """Commit each new log in the job's directory once, skipping files already in its ledger.

    Returns when a fresh listing has no pending files, or polls every minute if ``keep_polling`` is
    set. Spark's built-in file source would miss empty logs and recurse into subdirectories, so
    pending filenames are written to small manifests under ``checkpoint_dir``, and the stream reads
    one manifest per micro-batch.

    Files must be fully written before they are moved into the directory. A file never spans batches
    and its name is part of every feature row's key, so the stream is stateless and never drops late
    flows. On restart, Spark replays the unfinished batch and the job overwrites its partial output.
    """
    manifest_dir = f"{checkpoint_dir}/announced"

    def enqueue_pending_files() -> bool:
        filenames = ()
        pending = iter_filenames(
            job.pending(), from_listing=isinstance(job.logs, LogFolder)
        )
        for filenames in batched(pending, job.files_per_commit):
            storage.append_file(
                job.spark, manifest_dir, pa.table({"filename": filenames})
            )
        return bool(filenames)

    def commit_batch(files_df: DataFrame, _batch_id: int) -> None:
        job.commit_all(get_uncommitted_files(files_df, job.ledger.entries()))

    reader = job.spark.readStream.schema("filename string").option(
        "maxFilesPerTrigger", 1
    )
    while True:
        while enqueue_pending_files():
            manifest_df = reader.parquet(storage.literal_path(manifest_dir))
            run_stream(manifest_df, commit_batch, f"{checkpoint_dir}/progress")
        if not keep_polling:
            return
        time.sleep(POLL_SECONDS)


def fit_and_save_baseline_model(features_df: DataFrame, model_path: str) -> None:
    """Fit a baseline model on stored features and save it for :class:`AnomalyScoreSink`."""
    fit_scaling(select_training_rows(features_df)).save(
        features_df.sparkSession, model_path
    )


@dataclass(frozen=True)
class AnomalyScoreSink:
    """A sink that stores anomaly scores (distance from the baseline) instead of feature rows."""

    table: ParquetTable
    usual: Moments

    @classmethod
    def open(cls, spark: SparkSession, path: str, model_path: str) -> AnomalyScoreSink:
        """Create a sink from a saved model, which is loaded once and never updated by new files."""
        return cls(ParquetTable(spark, path, SCORES), Moments.load(spark, model_path))

    def replace(
        self, df: DataFrame, filenames: Sequence[str], on_stored: OnStored = ignore
    ) -> None:
        """Score ``df`` and overwrite the stored scores for ``filenames``."""
        self.table.replace(score_against_baseline(df, self.usual), filenames, on_stored)

    def filenames(self) -> DataFrame:
        """Return the distinct source filenames that have scores."""
        return self.table.filenames()

    def read(self) -> DataFrame:
        """Read all scores."""
        return self.table.read()
