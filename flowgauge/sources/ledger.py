"""The commit ledger, which tracks fully processed log files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    nullif,
    regexp_extract,
    split,
    substring,
    trim,
)

from flowgauge import storage
from flowgauge.functions import clock

LEDGER = {"filename": "string", "processed_at": "timestamp_ntz", "elapsed_s": "bigint"}


def parse_text_ledger(lines_df: DataFrame) -> DataFrame:
    """Parse text ledger lines from the ``value`` column into typed entries. Example line::

        2024-02-28 21:07:00 > file # nfcapd.202402282100.txt # any remark within 12 second(s).

    Lines without a filename are dropped, and unparseable timestamps or durations become null.
    Other columns are preserved.
    """
    line = col("value")
    seconds = regexp_extract(line, r"within (\d{1,18}) second\(s\)\.\z", 1)
    parsed_cols = {
        "filename": trim(get(split(line, "#", 3), 1)),
        "processed_at": clock.parse_timestamp(
            substring(line, 1, len("yyyy-MM-dd HH:mm:ss"))
        ),
        "elapsed_s": nullif(seconds, lit("")).cast("bigint"),
    }
    return lines_df.withColumns(parsed_cols).drop("value").filter(col("filename") != "")


def read_text_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse a text ledger file."""
    return parse_text_ledger(spark.read.text(storage.literal_path(path)))


@dataclass(frozen=True)
class Ledger:
    """An append-only Parquet table of committed files.

    ``inherited`` holds read-only entries from a legacy text ledger, which also count as committed.
    """

    spark: SparkSession
    path: str
    inherited: DataFrame | None = None

    def recorded(self) -> DataFrame:
        """Return the entries written by :meth:`record` so far."""
        return storage.read_table_or_empty(self.spark, self.path, LEDGER)

    def entries(self) -> DataFrame:
        """Return all current entries, including legacy ones. A file may appear more than once."""
        if self.inherited is None:
            return self.recorded()
        return self.recorded().unionByName(self.inherited.select(*LEDGER))

    def record(self, filenames: Sequence[str], elapsed_s: int) -> None:
        """Mark files as committed, recording the current local time and the elapsed seconds."""
        num_files = len(filenames)
        entries = {
            "filename": pa.array(filenames, pa.string()),
            "processed_at": pa.array([datetime.now()] * num_files, pa.timestamp("us")),
            "elapsed_s": pa.array([elapsed_s] * num_files, pa.int64()),
        }
        storage.append_file(self.spark, self.path, pa.table(entries))
