"""Partition overwrites for file-based tables, including partitions that become empty."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, collect_set

from flowgauge import storage

# Characters that Spark escapes as %XX in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")

# Spark writes empty partition values under this name and reads them back as null.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MAX_CONCURRENT_WRITES = 8


def overwrite_partitions(
    df: DataFrame, path: str, file_format: str, partition_cols: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_cols).format(file_format).save(path)


def replace_partitions(
    df: DataFrame, path: str, file_format: str, partitions_df: DataFrame
) -> None:
    """Overwrite the partitions listed in ``partitions_df`` with ``df``.

    ``partitions_df`` is a small DataFrame of partition values. Existing partitions that receive no
    rows are overwritten with a zero-row file, so any reader of the format sees the correct data.
    """
    partition_cols = partitions_df.columns
    observation = Observation()
    written_partitions = collect_set(array(*partition_cols)).alias("filled")
    rebalanced_df = df.hint("rebalance", *partition_cols).observe(
        observation, written_partitions
    )
    overwrite_partitions(rebalanced_df, path, file_format, partition_cols)
    to_clear = set(map(tuple, partitions_df.collect())) - set(
        map(tuple, observation.get["filled"])
    )
    empty_df = df.drop(*partition_cols).limit(0)

    def clear_partition(partition_dir: str) -> None:
        empty_df.write.mode("overwrite").format(file_format).save(
            f"{path}/{partition_dir}"
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
        list(
            pool.map(
                clear_partition,
                _find_existing_partition_dirs(
                    df.sparkSession, path, partition_cols, to_clear
                ),
            )
        )


def _find_existing_partition_dirs(
    spark: SparkSession,
    path: str,
    partition_cols: Sequence[str],
    partitions: Collection[tuple[str, ...]],
) -> list[str]:
    """Return the relative directories of the ``partitions`` that exist, using a single glob."""
    if not partitions:
        return []
    requested = {
        tuple(map(_partition_dir_name, partition_cols, values)) for values in partitions
    }
    levels = (
        ",".join(map(_escape_glob_alternative, set(names)))
        for names in zip(*requested, strict=True)
    )
    pattern = storage.literal_path(path) + "".join(f"/{{{level}}}" for level in levels)
    existing = (
        tuple(directory.split("/")[-len(partition_cols) :])
        for directory in storage.glob(spark, pattern)
    )
    return ["/".join(names) for names in requested.intersection(existing)]


def _partition_dir_name(column: str, value: str) -> str:
    escaped = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value
    )
    return f"{column}={escaped or _HIVE_DEFAULT_PARTITION}"


def _escape_glob_alternative(name: str) -> str:
    return storage.literal_path(name).replace(",", r"\,")
