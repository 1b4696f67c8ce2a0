"""A merge-on-read Parquet table for streaming upserts."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, max_by

from flowgauge import schemas, storage
from flowgauge.functions import clock
from flowgauge.functions.numbers import div
from flowgauge.operators import skew
from flowgauge.sinks.partitions import overwrite_partitions

# An hourly partition is compacted before its number of active parts would exceed this limit.
MAX_PARTS = 8

_PART_PATH_PATTERN = re.compile(r"hour=(-?\d+)/part=(\d+)-(base|changes)$")


@dataclass(frozen=True)
class UpsertTable:
    """A table with one current row per ``key``, which must include ``time_column``.

    Rows are partitioned by ``hour``, which is ``time_column`` in hours since the Unix epoch. Within
    each partition, batch N writes the part ``N-changes`` and overwrites it on retry, so write cost
    scales with the number of changed rows regardless of their age. When a partition has too many
    parts, the batch also compacts them into ``N-base``, a snapshot of the partition before the
    batch. Readers start from the latest base, and a replayed batch reads the same rows whether or
    not its base was written.
    """

    spark: SparkSession
    path: str
    schema: schemas.Schema
    key: Sequence[str]
    time_column: str

    def upsert(
        self, df: DataFrame, batch_id: int, hours: Iterable[int] | None = None
    ) -> None:
        """Insert or update the rows of ``df`` by key.

        Pass ``hours`` covering all rows to avoid caching ``df`` and scanning it for its partitions.
        """
        typed_df = df.select(
            *(col(name).cast(dtype) for name, dtype in self.schema.items())
        )
        if hours is None:
            with storage.cached(typed_df) as changes_df:
                self._write(changes_df, batch_id, self.rows_by_hour(changes_df))
        else:
            self._write(typed_df, batch_id, hours)

    def read(self, where: Column | None = None) -> DataFrame:
        """Return the latest version of each key among the versions matching ``where``."""
        return self._newest(
            self.versions() if where is None else self.versions().filter(where)
        )

    def read_before(
        self,
        batch_id: int,
        keys_df: DataFrame,
        hour_counts: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Return matching rows as they were before ``batch_id``, even when it is being replayed.

        ``keys_df`` contains ``time_column`` and optionally other key columns. Only its hourly
        partitions are listed and read, and only matching versions are shuffled. To save a scan, set
        ``hour_counts`` to the result of :meth:`rows_by_hour` for ``keys_df`` or a superset of it.
        """
        if hour_counts is None:
            hour_counts = self.rows_by_hour(keys_df)
        if sum(hour_counts.values()) <= skew.MAX_BROADCAST_ROWS:
            keys_df = broadcast(keys_df)
        versions_df = self._scan(self._parts(hour_counts, batch_id))
        return self._newest(versions_df.join(keys_df, keys_df.columns, "left_semi"))

    def versions(self) -> DataFrame:
        """Return all row versions in the active parts, with their ``batch_id``."""
        return self._scan(self._parts(["*"]))

    def superseded(self) -> list[str]:
        """List the directories superseded by compaction, which can be deleted between batches."""
        part_dirs = storage.glob(
            self.spark, f"{storage.literal_path(self.path)}/hour=*/part=*"
        )
        return sorted(set(part_dirs).difference(*self._parts(["*"])))

    def rows_by_hour(self, df: DataFrame) -> dict[int, int]:
        """Count the rows of ``df`` per hour of ``time_column``."""
        return dict(df.groupBy(self._hour()).count().collect())

    def _hour(self) -> Column:
        hour_start = clock.floor_to_window(
            clock.timestamp_to_micros(self.time_column), clock.HOUR
        )
        return div(hour_start, clock.HOUR).alias("hour")

    def _write(
        self, changes_df: DataFrame, batch_id: int, hours: Iterable[int]
    ) -> None:
        parts = self._parts(hours, batch_id)
        parts_to_compact = (
            part_dirs for part_dirs in parts if len(part_dirs) >= MAX_PARTS
        )
        base_df = self._newest(self._scan(parts_to_compact))
        # Readers never miss a row, whether the base is written before or after the changes.
        output_df = self._as_part(changes_df, batch_id, f"{batch_id}-changes").union(
            self._as_part(base_df, batch_id - 1, f"{batch_id}-base")
        )
        partition_cols = ["hour", "part"]
        rebalanced_df = output_df.hint("rebalance", *partition_cols)
        overwrite_partitions(rebalanced_df, self.path, "parquet", partition_cols)

    def _as_part(self, df: DataFrame, batch_id: int, part: str) -> DataFrame:
        version = lit(batch_id).cast("bigint").alias("batch_id")
        return df.select("*", version, self._hour(), lit(part).alias("part"))

    def _parts(
        self, hours: Iterable[int | str], before: float = math.inf
    ) -> list[list[str]]:
        """List each hour's active part directories as of the start of batch ``before``."""
        root = storage.literal_path(self.path)
        visible_parts = []
        for pattern in hours:
            for part_dir in storage.glob(self.spark, f"{root}/hour={pattern}/part=*"):
                hour, batch_id, part_type = _PART_PATH_PATTERN.search(part_dir).groups()
                if (int(batch_id), part_type) <= (before, "base"):
                    visible_parts.append((int(batch_id), part_type, hour, part_dir))
        active_dirs = defaultdict(list)
        for _, part_type, hour, part_dir in sorted(visible_parts):
            active_dirs[hour] = (
                [part_dir] if part_type == "base" else [*active_dirs[hour], part_dir]
            )
        return list(active_dirs.values())

    def _scan(self, parts: Iterable[Sequence[str]]) -> DataFrame:
        schema = {**self.schema, "batch_id": "bigint"}
        paths = list(map(storage.literal_path, chain.from_iterable(parts)))
        if not paths:
            return storage.create_empty_df(self.spark, schema)
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(*paths)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        value_cols = (name for name in self.schema if name not in self.key)
        latest_values = (max_by(name, "batch_id").alias(name) for name in value_cols)
        return versions_df.groupBy(*self.key).agg(*latest_values).select(*self.schema)
