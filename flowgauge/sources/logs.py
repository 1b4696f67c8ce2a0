"""Flow log sources backed by a directory of files or an archive table of log lines."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, replace, url_decode, when

from flowgauge import schemas, storage
from flowgauge.functions.filenames import LOG_PREFIX, is_log_name
from flowgauge.operators.bookkeeping import filter_by_filenames

# Bypass Hadoop's checksum layer for local files because it fails on filenames containing a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Hadoop appends this suffix to a filename while the copy is in progress.
_COPYING_SUFFIX = "._COPYING_"

Prepare = Callable[[DataFrame], DataFrame]


class LogGroup(NamedTuple):
    """A group of log files and their transformed rows, cached or staged for cheap reuse."""

    filenames: Sequence[str]
    rows: DataFrame


class LogSource(Protocol):
    """A source of log files identified by filename."""

    def filenames(self) -> DataFrame:
        """Return the distinct log filenames in a ``filename`` column."""

    def groups(
        self, files_df: DataFrame, max_files: int, transform: Prepare
    ) -> Iterator[LogGroup]:
        """Yield the logs in ``files_df`` in groups, each valid only until the next is requested.

        Each line is read once, as ``filename`` and ``value``, and passed through ``transform``.
        """


@dataclass(frozen=True)
class LogFolder:
    """A non-recursive source of regular ``nfcapd*`` files in a local or cluster directory.

    Each group is limited to ``bytes_per_group`` bytes of text, unless it is a single file.
    """

    spark: SparkSession
    path: str
    bytes_per_group: int = 256 << 30

    def filenames(self) -> DataFrame:
        """List the log files, including empty ones, without opening files or subdirectories."""
        return storage.create_filename_df(self.spark, list(self._sizes()))

    def lines(self, filenames: Sequence[str] | None = None) -> DataFrame:
        """Read the lines of the given logs (all by default). Large files are split across tasks."""
        escaped_paths, literal_dfs = [], []
        for name in self._sizes() if filenames is None else filenames:
            path = f"{self.path}/{name}"
            # Hadoop cannot unescape names containing a colon, and Spark can only disable globbing
            # for one path at a time.
            if ":" in name and storage.literal_path(path) != path:
                literal_dfs.append(self._scan([path], __globPaths__="false"))
            else:
                escaped_paths.append(storage.literal_path(path))
        escaped_df = (
            self._scan(escaped_paths)
            if escaped_paths
            else storage.create_empty_df(self.spark, schemas.LINES)
        )
        return reduce(DataFrame.union, literal_dfs, escaped_df)

    def groups(
        self, files_df: DataFrame, max_files: int, transform: Prepare
    ) -> Iterator[LogGroup]:
        """Yield cached groups in filename order, skipping files that no longer exist."""
        for filenames in self._bundle(files_df, max_files):
            with storage.cached(transform(self.lines(filenames))) as group_df:
                yield LogGroup(filenames, group_df)

    def _scan(self, paths: list[str], **options: str) -> DataFrame:
        # Spark reports URI-encoded filenames, where "+" is literal and must not decode to a space.
        encoded = col("_metadata.file_name")
        decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
        filename = when(encoded.contains("%"), decoded).otherwise(encoded)
        lines_df = self.spark.read.options(**_NO_CHECKSUM_OPTIONS, **options).text(
            paths
        )
        return lines_df.select(filename.alias("filename"), "value")

    def _bundle(self, files_df: DataFrame, max_files: int) -> Iterator[list[str]]:
        sizes, group, group_bytes = self._sizes(), [], 0
        for name in filter(
            sizes.__contains__, iter_filenames(files_df, from_listing=True)
        ):
            if group and (
                len(group) == max_files
                or group_bytes + sizes[name] > self.bytes_per_group
            ):
                yield group
                group, group_bytes = [], 0
            group.append(name)
            group_bytes += sizes[name]
        if group:
            yield group

    def _sizes(self) -> dict[str, int]:
        file_system, log_dir = storage.locate(self.spark, self.path)
        entries = (
            (status.getPath().getName(), status)
            for status in file_system.listStatus(log_dir)
        )
        return {
            name: status.getLen()
            for name, status in entries
            if name.startswith(LOG_PREFIX)
            and not name.endswith(_COPYING_SUFFIX)
            and status.isFile()
        }


@dataclass(frozen=True)
class LogTable:
    """A log source backed by an archive table with one (``filename``, ``value``) row per line."""

    table: DataFrame

    def filenames(self) -> DataFrame:
        """Return the distinct filenames that match the flow log naming pattern."""
        return self.table.filter(is_log_name()).select("filename").distinct()

    def groups(
        self, files_df: DataFrame, max_files: int, transform: Prepare
    ) -> Iterator[LogGroup]:
        """Yield groups from one archive scan, staged in shared storage by filename hash bucket."""
        files_df, num_files = storage.checkpoint_with_metrics(
            files_df.select("filename"), count("*")
        )
        if not num_files:
            return
        bucket = pmod(F.hash("filename"), lit(math.ceil(num_files / max_files))).alias(
            "bucket"
        )
        bucketed_df = transform(filter_by_filenames(self.table, files_df)).select(
            "*", bucket
        )
        with storage.scratch_table(
            bucketed_df, ["bucket"] if num_files > max_files else []
        ) as staged_df:
            file_rows = (
                files_df.select(bucket, "filename")
                .orderBy("bucket", "filename")
                .toLocalIterator()
            )
            for bucket_id, bucket_rows in groupby(file_rows, lambda row: row.bucket):
                for filenames in batched(
                    (row.filename for row in bucket_rows), max_files
                ):
                    in_group = (col("bucket") == bucket_id) & col("filename").isin(
                        *filenames
                    )
                    yield LogGroup(filenames, staged_df.filter(in_group).drop("bucket"))


def iter_filenames(files_df: DataFrame, from_listing: bool = False) -> Iterator[str]:
    """Iterate over ``filename`` values in ascending order, fetching one partition at a time.

    Sorting in Spark evaluates the input twice because of the sampling pass. Set ``from_listing``
    when the names come from a directory listing, which already fits in driver memory, to collect
    them in one pass and sort on the driver instead.
    """
    filenames_df = files_df.select("filename")
    if from_listing:
        rows = sorted(
            filenames_df.collect(),
            key=lambda row: (row.filename is not None, row.filename),
        )
    else:
        rows = filenames_df.orderBy("filename").toLocalIterator()
    return (row.filename for row in rows)
