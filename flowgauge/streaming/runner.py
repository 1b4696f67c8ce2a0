"""Streaming query runner and the base class for jobs that process decoded flow records."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, timestamp_micros, unix_micros

from flowgauge import storage
from flowgauge.functions import clock
from flowgauge.schemas import FLOW_RECORDS, Schema, to_ddl
from flowgauge.settings import DEFAULT_SITE, Site
from flowgauge.sinks.upsert_table import UpsertTable

POLL_SECONDS = 60

# Use RocksDB with changelog checkpointing to keep state on disk and upload only its changes.
# Explicit session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_record_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream decoded records from Parquet files moved into ``input_dir`` or its subdirectories."""
    return (
        spark.readStream.schema(to_ddl(FLOW_RECORDS))
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
        )
        .parquet(storage.literal_path(input_dir))
    )


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    keep_polling: bool = False,
) -> None:
    """Run a streaming query, passing each micro-batch's new or updated rows to ``write_batch``.

    Returns after processing the input available at startup. If ``keep_polling`` is set, triggers
    every minute until stopped instead.
    """
    polling_trigger = {"processingTime": f"{POLL_SECONDS} seconds"}
    trigger = polling_trigger if keep_polling else {"availableNow": True}
    with _apply_state_store_defaults(stream_df.sparkSession):
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for settings that are not already configured.

    A query copies the session config when it starts, so the defaults can be unset afterwards.
    """
    defaults = dict(_STATE_SETTINGS)
    if storage.is_local(spark):
        # Spark never coalesces state partitions, and the default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class LiveJob(ABC):
    """Base class for streaming jobs that incrementally update a result table.

    Records may arrive out of order and arbitrarily late. The checkpoint and tables are stored
    under ``folder``, which must be on shared storage.
    """

    spark: SparkSession
    folder: str
    site: Site = DEFAULT_SITE

    def run(self, records_df: DataFrame, keep_polling: bool = False) -> None:
        """Process a stream of records, resuming from the last checkpoint."""
        checkpoint_dir = f"{self.folder}/checkpoint"
        run_stream(
            self.updates(records_df), self.write_batch, checkpoint_dir, keep_polling
        )

    @property
    @abstractmethod
    def table(self) -> UpsertTable:
        """The job's result table."""

    @abstractmethod
    def updates(self, records_df: DataFrame) -> DataFrame:
        """Transform the input records into a streaming DataFrame of updates."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`updates`. Implementations must be idempotent."""
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Read the current result."""
        return self.table.read()

    def _table(
        self, name: str, schema: Schema, key_cols: Iterable[str], time_col: str
    ) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/{name}", schema, tuple(key_cols), time_col
        )


def with_event_time(records_df: DataFrame, time_micros: Column) -> DataFrame:
    """Add ``batch_time`` and ``event_time`` (wall-clock time treated as UTC for Spark windowing).

    No watermark is set, so late records are never dropped and state grows with the number of keys.
    """
    return records_df.withColumns(
        {"event_time": timestamp_micros(time_micros), "batch_time": current_timestamp()}
    )


def is_new_group() -> Column:
    """Return an aggregate that is true only in the micro-batch where a group first appears.

    Spark stores each batch's timestamp in the checkpoint, so the result is deterministic on replay.
    """
    return F.min("batch_time") == F.max("batch_time")


def to_wall_clock(event_time: Column | str) -> Column:
    """Convert an event time back to its wall-clock timestamp."""
    return clock.micros_to_timestamp(unix_micros(event_time))
