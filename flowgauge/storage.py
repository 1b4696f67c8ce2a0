"""Shared storage utilities for results and intermediate data that must survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from flowgauge.schemas import Schema, to_ddl

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_dir: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single JVM)."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_root(spark: SparkSession) -> str:
    """Return the root directory shared by all nodes. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="flowgauge-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique work directory path in shared storage."""
    parent = _scratch_dir.get() or get_shared_root(spark).rstrip("/")
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Place this thread's new work directories under a temporary directory, deleted on exit.

    Results that depend on intermediate tables must be written elsewhere before the block exits.
    """
    with _temporary_dir(spark) as path:
        token = _scratch_dir.set(path)
        try:
            yield
        finally:
            _scratch_dir.reset(token)


@contextmanager
def _temporary_dir(spark: SparkSession) -> Iterator[str]:
    path = new_work_dir(spark, "scratch")
    try:
        yield path
    finally:
        file_system, hadoop_path = locate(spark, path)
        file_system.delete(hadoop_path, True)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, truncating its lineage."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, *metrics: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Checkpoint ``frame`` and return it, followed by the values of the aggregate ``metrics``."""
    return _save_with_metrics(checkpoint, frame, metrics)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within the block. Lineage is kept, so lost partitions can be recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def write_table(
    frame: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table, by default to a work directory, and read it back.

    This truncates lineage like a checkpoint but uses a fraction of the space for wide rows.
    """
    spark = frame.sparkSession
    path = path or new_work_dir(spark, "table")
    output_df = frame.hint("rebalance", *partition_by) if partition_by else frame
    output_df.write.partitionBy(*partition_by).parquet(path)
    return (
        spark.read.schema(frame.schema)
        .parquet(literal_path(path))
        .select(*frame.columns)
    )


@contextmanager
def scratch_table(
    frame: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize ``frame`` as a temporary Parquet table that is deleted on exit."""
    with _temporary_dir(frame.sparkSession) as path:
        yield write_table(frame, path, partition_by)


def append_file(spark: SparkSession, table_dir: str, arrow_table: pa.Table) -> None:
    """Atomically append a small file to a Parquet table without running a Spark job."""
    buffer = pa.BufferOutputStream()
    filename = f"part-{uuid.uuid4().hex}.parquet"
    pq.write_table(arrow_table, buffer)
    file_system, temp_path = locate(spark, f"{table_dir}/_{filename}")
    with closing(file_system.create(temp_path)) as stream:
        stream.write(buffer.getvalue().to_pybytes())
    if not file_system.rename(temp_path, locate(spark, f"{table_dir}/{filename}")[1]):
        raise OSError(f"could not add {filename} to {table_dir}")


def write_table_with_metrics(
    frame: DataFrame, *metrics: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Write ``frame`` and return it, followed by the values of the aggregate ``metrics``."""
    return _save_with_metrics(write_table, frame, metrics)


def _save_with_metrics(
    save: Callable[[DataFrame], DataFrame], frame: DataFrame, metrics: Sequence[Column]
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Save ``frame``, observing ``metrics`` during the write to avoid an extra pass."""
    observation = Observation()
    named_metrics = {f"measure_{index}": metric for index, metric in enumerate(metrics)}
    saved_df = save(
        frame.observe(
            observation, *(named_metrics[name].alias(name) for name in named_metrics)
        )
    )
    values = observation.get
    return saved_df, *(values[name] for name in named_metrics)


def read_table_or_empty(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(to_ddl(schema)).parquet(literal_path(path)).select(*schema)


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = [lit(None).cast(dtype).alias(name) for name, dtype in schema.items()]
    return spark.range(0).select(*columns).limit(0)


def create_filename_df(spark: SparkSession, filenames: Sequence[str]) -> DataFrame:
    """Create a DataFrame with a single ``filename`` column."""
    return spark.createDataFrame(
        pa.table({"filename": pa.array(filenames, pa.string())})
    )


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists on the file system for its URI scheme."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    file_system, hadoop_path = locate(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its URI scheme."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a local or cluster path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
