"""Input and output conventions shared by the document operators.

A documents table has an integer ``doc_id`` and a ``text`` column. All operators follow these rules:

- Other columns pass through unchanged, regardless of name, unless the name matches a result
  column, in which case the result overwrites it.
- A document is identified by its id and text. Rows that match on both are the same document, and
  each gets that document's result; rows that share only the id are different documents.
- One document is *earlier* than another if its id is smaller. Null ids sort last, and a hash of
  the text breaks ties.
- An empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    sequence,
    xxhash64,
)

from flowgauge.functions.numbers import MAX_BIGINT, as_column
from flowgauge.operators.skew import find_hot_keys

# Composite key that identifies and orders documents. Neither column is ever null.
KEY_COLUMNS = ("id", "digest")
KEY_SCHEMA = "id bigint, digest bigint"

_COPIES_PER_BUNDLE = 256


@dataclass(frozen=True)
class Corpus:
    """A documents table with its pass-through columns aliased to avoid name collisions."""

    rows: DataFrame
    names: Sequence[str]

    @classmethod
    def of(cls, documents: DataFrame, **input_cols: str) -> Corpus:
        """Wrap a table, exposing ``doc_id``, ``text`` and ``input_cols`` (``alias=column``)."""
        aliases = {"doc_id": "doc_id", "text": "text"}
        aliases.update({column.lower(): alias for alias, column in input_cols.items()})
        original_names = documents.columns
        internal_names = [
            aliases.pop(name.lower(), f"other_{i}")
            for i, name in enumerate(original_names)
        ]
        return cls(documents.toDF(*internal_names), original_names)

    def keyed(self, *extra_cols: Column) -> DataFrame:
        """Return the rows with ``KEY_COLUMNS`` added, including ``extra_cols`` in the digest."""
        return self.rows.select(
            "*",
            coalesce(col("doc_id").cast("bigint"), lit(MAX_BIGINT)).alias("id"),
            xxhash64("text", isnull("doc_id"), *extra_cols).alias("digest"),
        )

    def has_hot_id(self) -> bool:
        """Return whether any id has too many rows for a single task. Reads only ``doc_id``."""
        return not find_hot_keys(self.rows, ["doc_id"]).isEmpty()

    def finish(self, df: DataFrame, **results: Column | str) -> DataFrame:
        """Select the input columns under their original names, adding or overwriting ``results``."""
        pending = {
            name: as_column(value).alias(name) for name, value in results.items()
        }
        columns = []
        for internal_name, name in zip(self.rows.columns, self.names, strict=True):
            if name.lower() not in results:
                columns.append(col(internal_name).alias(name))
            elif name.lower() in pending:
                columns.append(pending.pop(name.lower()))
        return df.select(*columns, *pending.values())


def add_copy_index(df: DataFrame) -> DataFrame:
    """Add a ``copy`` column that numbers duplicate rows from 0, for use as a shuffle salt.

    A window would send all duplicates to one task, and a random salt would change on task retry.
    Instead, duplicates are counted, repartitioned in bundles, and only then exploded back to rows.
    """
    bundle_starts = sequence(lit(0), col("count") - 1, lit(_COPIES_PER_BUNDLE))
    copy_indices = sequence(
        "bundle", least(col("bundle") + _COPIES_PER_BUNDLE, "count") - 1
    )
    # Bundles are small until exploded, so set the partition count to stop AQE from coalescing them.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.groupBy(*df.columns)
        .count()
        .withColumn("bundle", explode(bundle_starts))
        .repartition(num_partitions, *df.columns, "bundle")
        .select(*df.columns, explode(copy_indices).alias("copy"))
    )
