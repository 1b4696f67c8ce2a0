"""Exact order statistics of the 32 features.

These jobs rank a histogram instead of the rows. Duplicate values, especially the many zeros, are
aggregated before any shuffle, and the distinct values are ranked in parallel by range bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    date_add,
    desc,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from flowgauge import schemas
from flowgauge.functions import clock
from flowgauge.functions.addresses import address_scope
from flowgauge.functions.numbers import total, weighted_stddev, wide
from flowgauge.functions.rows import explode_records, record
from flowgauge.models.vectors import (
    NUM_FEATURES,
    FEATURE_NAMES,
    Moments,
    select_training_rows,
)
from flowgauge.operators.skew import broadcast_if_small, with_cumulative_count
from flowgauge.settings import DEFAULT_SITE, Site
from flowgauge.storage import checkpoint, write_table

# Number of most frequent values whose ranks are broadcast.
COMMON_VALUES = 50_000

_CORRELATIONS_SCHEMA = pa.schema(
    {"feature_a": pa.string(), "feature_b": pa.string(), "correlation": pa.float64()}
)


def feature_profile(
    features: DataFrame,
    site: Site = DEFAULT_SITE,
    percentiles: Sequence[int] = (50, 99),
) -> DataFrame:
    """Compute each feature's zero count, range, mean, stddev and exact percentiles per scope."""
    value, frequency = col("value"), col("rows")

    def percentile(percent: int) -> Column:
        is_reached = col("running") * 100 >= col("overall") * percent
        return F.min(when(is_reached, value)).alias(f"p{percent}")

    unpivoted_df = select_training_rows(features).select(
        address_scope("keyIp", site).alias("scope"), _unpivot_features()
    )
    return (
        _ranked_histogram(unpivoted_df, ["scope", "feature"])
        .groupBy("scope", "feature")
        .agg(
            F.sum(frequency).alias("row_count"),
            total(frequency, value == 0).alias("zero_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (F.sum(value * frequency) / F.sum(frequency)).alias("mean_value"),
            weighted_stddev(value, frequency).alias("std_value"),
            *map(percentile, percentiles),
        )
        .withColumn("feature", get(lit(FEATURE_NAMES), "feature"))
    )


def feature_drift(features: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Compute the day-over-day drift of each feature's distribution, per day and scope.

    ``drift`` is the two-sample Kolmogorov-Smirnov distance: the maximum difference between the two
    days' empirical CDFs. Differences are summed as integers, so identical days give exactly 0.
    Rows without a valid minute label, and days that follow a day with no data, are excluded.
    """
    day = clock.micros_to_date(clock.parse_minute_label("tstamp")).alias("day")
    dated_df = write_table(
        select_training_rows(features).select("*", day).filter(isnotnull("day"))
    )
    dated_df = dated_df.withColumn("scope", address_scope("keyIp", site))
    group_keys = ["feature_date", "scope"]

    def count_with_previous_day(df: DataFrame, *keys: str) -> DataFrame:
        contributions = explode_records(
            record(feature_date="day", today="count", yesterday=0),
            record(feature_date=date_add("day", 1), today=0, yesterday="count"),
        )
        daily_counts = (
            df.groupBy("day", "scope", *keys)
            .count()
            .select("scope", *keys, contributions)
        )
        return daily_counts.groupBy(*group_keys, *keys).sum("today", "yesterday")

    sample_sizes = count_with_previous_day(dated_df).toDF(
        *group_keys, "row_count", "previous_count"
    )
    sample_sizes = broadcast_if_small(
        checkpoint(sample_sizes.filter("row_count > 0 AND previous_count > 0"))
    )
    scaled_diff = wide("today") * wide("previous_count") - wide("yesterday") * wide(
        "row_count"
    )
    histogram = checkpoint(
        count_with_previous_day(
            dated_df.select("day", "scope", _unpivot_features()), "feature", "value"
        )
        .toDF(*group_keys, "feature", "value", "today", "yesterday")
        .join(sample_sizes, group_keys)
        .withColumn("lead", scaled_diff)
    )
    ks_distance = (
        F.max(F.abs("running")).cast("double")
        / col("row_count")
        / col("previous_count")
    )
    return (
        with_cumulative_count(histogram, [*group_keys, "feature"], "value", "lead")
        .groupBy(*group_keys, "feature", "row_count", "previous_count")
        .agg(ks_distance.alias("drift"))
        .withColumn("feature", get(lit(FEATURE_NAMES), "feature"))
    )


def feature_correlations(features: DataFrame) -> DataFrame:
    """Compute Spearman's rank correlation for each feature pair; null if either is constant.

    Tied values get their average rank. A correlation near 1 or -1 indicates redundant features.
    """
    indexed_df = write_table(
        select_training_rows(features).select(
            monotonically_increasing_id().alias("row"), *schemas.FEATURES
        )
    )
    unpivoted_df = indexed_df.select("row", _unpivot_features())
    average_rank = col("running") - (col("rows") - 1) / 2
    ranks = checkpoint(
        _ranked_histogram(unpivoted_df, ["feature"]).select(
            "feature", "value", "rows", average_rank.alias("rank")
        )
    )
    rank_cols = (
        F.max(when(col("feature") == i, col("rank"))) for i in range(NUM_FEATURES)
    )
    ranked_df = (
        _join_ranks(unpivoted_df, ranks)
        .groupBy("row")
        .agg(array(*rank_cols).alias("ranks"))
    )
    moments = Moments.of(ranked_df, col("ranks"))
    has_variance = moments.inverse_deviation > 0
    correlation = np.clip(moments.correlation, -1, 1)
    sorted_indices = sorted(range(NUM_FEATURES), key=FEATURE_NAMES.__getitem__)
    pairs = [
        {
            "feature_a": FEATURE_NAMES[a],
            "feature_b": FEATURE_NAMES[b],
            "correlation": (
                correlation[a, b] if has_variance[a] and has_variance[b] else None
            ),
        }
        for a, b in combinations(sorted_indices, 2)
    ]
    return features.sparkSession.createDataFrame(
        pa.Table.from_pylist(pairs, _CORRELATIONS_SCHEMA)
    )


def _join_ranks(unpivoted_df: DataFrame, ranks: DataFrame) -> DataFrame:
    """Join values to their ranks, broadcasting frequent values so no hot key is shuffled."""
    join_keys = ["feature", "value"]
    frequent_ranks = broadcast(
        checkpoint(ranks.orderBy(desc("rows"), *join_keys).limit(COMMON_VALUES))
    )
    infrequent_df = unpivoted_df.join(frequent_ranks, join_keys, "left_anti").join(
        ranks, join_keys
    )
    return unpivoted_df.join(frequent_ranks, join_keys).unionByName(infrequent_df)


def _unpivot_features() -> Column:
    """Unpivot the feature columns into rows of ``feature`` (the index) and ``value``."""
    values = array(*(col(name).cast("double") for name in schemas.FEATURES))
    return posexplode(values).alias("feature", "value")


def _ranked_histogram(unpivoted_df: DataFrame, keys: list[str]) -> DataFrame:
    histogram = checkpoint(
        unpivoted_df.groupBy(*keys, "value").agg(count("*").alias("rows"))
    )
    return with_cumulative_count(histogram, keys, "value", "rows")
