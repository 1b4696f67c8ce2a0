"""Joins and cumulative sums that handle data skew from hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    log1p,
    pmod,
    sequence,
    xxhash64,
)

from flowgauge.functions.numbers import div

# Approximate maximum number of rows that one task receives for a single key.
ROWS_PER_SHARD = 50_000

# Narrow tables with up to this many rows are broadcast.
MAX_BROADCAST_ROWS = 1_000_000

# After salting this many of the most frequent keys, no other can exceed 0.01 percent of the rows.
MAX_HOT_KEYS = 10_000

# Cumulative sums use log-scale buckets with a relative width of about 1 / this value.
_BUCKETS_PER_LOG_UNIT = 256


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count ``table`` and add a broadcast hint if it is small.

    Larger tables use shuffle joins, where adaptive query execution splits skewed partitions.
    """
    return broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    row_count: str | None = None,
    how: str = "inner",
    heaviest: int | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that has few rows per key, salting hot keys to avoid skew.

    Rows with a hot key are salted by a hash of ``salt_cols``, and only that key's lookup rows are
    replicated for each salt value. The hot key list is broadcast and has at most ``MAX_HOT_KEYS``
    rows. If ``lookup`` has one row per key and a column with that key's row count in ``df``, pass
    the column name as ``row_count`` to avoid an extra scan of ``df``. If an upper bound on rows per
    key is known, pass it as ``heaviest``; a plain join is used if it is at most ``ROWS_PER_SHARD``.
    """
    if heaviest is not None and heaviest <= ROWS_PER_SHARD:
        return df.join(lookup, list(keys), how)
    hot_keys_df = broadcast(
        find_hot_keys(lookup, keys, row_count) if row_count else find_hot_keys(df, keys)
    )
    max_salt = coalesce("last_shard", lit(0))
    salted_df = df.join(hot_keys_df, list(keys), "left").select(
        *df.columns, pmod(xxhash64(*salt_cols), max_salt + 1).alias("salt")
    )
    replicated_lookup_df = lookup.join(hot_keys_df, list(keys), "left").select(
        *lookup.columns, explode(sequence(lit(0), max_salt)).alias("salt")
    )
    return salted_df.join(replicated_lookup_df, [*keys, "salt"], how).drop("salt")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_count: str | None = None
) -> DataFrame:
    """Return the most frequent keys that need salting, each with a zero-based ``last_shard``."""
    if row_count is None:
        df, row_count = df.groupBy(*keys).count(), "count"
    return (
        df.filter(col(row_count) > ROWS_PER_SHARD)
        .orderBy(desc(row_count), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, div(row_count, ROWS_PER_SHARD).alias("last_shard"))
    )


def with_cumulative_count(
    histogram: DataFrame, keys: Sequence[str], value: str, count: str
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``count`` by ``value``, and ``overall``, its total.

    ``histogram`` has one row per key and non-negative value. A plain window would sort all of a
    key's values in one task. Instead, each log-scale bucket is summed independently and offset by
    the totals of the preceding buckets. Fewer than 12,000 buckets cover all 64-bit values.
    """
    bucketed_df = histogram.withColumn(
        "band", floor(log1p(value) * _BUCKETS_PER_LOG_UNIT)
    )
    running_window = Window.partitionBy(*keys).orderBy("band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*keys, "band")
        .agg(F.sum(count).alias("in_band"))
        .select(
            *keys,
            "band",
            (F.sum("in_band").over(running_window) - col("in_band")).alias(
                "below_band"
            ),
            F.sum("in_band").over(full_window).alias("overall"),
        )
    )
    bucket_running_sum = F.sum(count).over(
        Window.partitionBy(*keys, "band").orderBy(value)
    )
    return (
        bucketed_df.withColumn("running", bucket_running_sum)
        .join(offsets_df, [*keys, "band"])
        .withColumn("running", col("below_band") + col("running"))
        .drop("band", "below_band")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark recognises this pattern and keeps only ``limit`` rows per group in each task before the
    shuffle, so even very large groups stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)
