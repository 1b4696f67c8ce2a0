"""Approximate aggregations with stated error bounds, for when exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    left,
    length,
    lit,
    pmod,
    spark_partition_id,
    substr,
    substring_index,
    xxhash64,
)

from flowgauge.functions import clock
from flowgauge.functions.addresses import is_monitored
from flowgauge.functions.rows import explode_records, record
from flowgauge.operators.traffic import UNKNOWN_PROTOCOL
from flowgauge.settings import DEFAULT_SITE, Site

# 2**14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
HLL_PRECISION = 14

# A KLL sketch of this size has a rank error of about 0.04 percent.
QUANTILE_SKETCH_SIZE = 8192
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Per-partition sketches are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 256

# A frequent-items sketch with m counters overcounts by at most this factor times N / m.
_FREQUENT_ITEMS_ERROR = 3.5


def build_daily_peer_sketches(
    records: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute the flow count and a mergeable HLL sketch of peers per monitored source and day."""
    return (
        records.filter(is_monitored("src_ip", site))
        .groupBy(
            col("src_ip").alias("host_ip"),
            clock.micros_to_date(clock.flow_end()).alias("flow_date"),
        )
        .agg(
            count("*").alias("flow_count"),
            hll_sketch_agg(xxhash64("dst_ip"), HLL_PRECISION).alias("sketch"),
        )
    )


def estimate_peers(sketches: DataFrame) -> DataFrame:
    """Estimate each host's distinct peers per day and over ``all`` days from the daily sketches."""
    periods = array(col("flow_date").cast("string"), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("host_ip", "period")
        .agg(
            F.sum("flow_count").alias("flow_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("peers"),
        )
    )


def estimate_flow_quantiles(records: DataFrame) -> DataFrame:
    """Estimate quantiles of bytes, packets and duration per protocol, without interpolation."""
    measures = ("bytes", "packets", "duration_ms")
    sketch = col("sketch")
    return (
        records.select(
            coalesce("protocol", lit(UNKNOWN_PROTOCOL)).alias("protocol"),
            _merge_group().alias("merge_group"),
            *measures,
        )
        .groupBy("protocol", "merge_group")
        .agg(
            *(kll_sketch_agg_bigint(m, QUANTILE_SKETCH_SIZE).alias(m) for m in measures)
        )
        .select(
            "protocol",
            explode_records(*(record(measure=lit(m), sketch=m) for m in measures)),
        )
        .filter(kll_sketch_get_n_bigint(sketch) > 0)
        .groupBy("protocol", "measure")
        .agg(kll_merge_agg_bigint(sketch, QUANTILE_SKETCH_SIZE).alias("sketch"))
        .select(
            "protocol",
            "measure",
            kll_sketch_get_n_bigint(sketch).alias("value_count"),
            *(
                kll_sketch_get_quantile_bigint(sketch, lit(rank)).alias(name)
                for name, rank in QUANTILES.items()
            ),
        )
    )


def find_heavy_hitter_conversations(
    records: DataFrame, threshold_divisor: int = 2000
) -> DataFrame:
    """Find source-destination pairs with more than 1 / ``threshold_divisor`` of all flows.

    Each task keeps a fixed number of counters, and only those are shuffled. Estimates never
    undercount and overcount by at most half the threshold, so there are no false negatives and no
    pair below half the threshold is reported.
    """
    num_counters = lit(int(2 * threshold_divisor * _FREQUENT_ITEMS_ERROR))
    # Length-prefix the source so the pair can be decoded whatever characters the addresses contain.
    encoded_pair = concat(length("src_ip").cast("string"), lit(" "), "src_ip", "dst_ip")
    length_prefix = substring_index("item", " ", 1)
    addresses = substr("item", length(length_prefix) + 2)
    source_length = length_prefix.cast("int")
    top_pairs = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * threshold_divisor)
    )
    # Spark cannot combine zero sketches, so add a null placeholder row to guarantee at least one.
    placeholder_df = records.sparkSession.range(1, numPartitions=1).select(lit(None))
    return (
        records.select(encoded_pair.alias("pair"))
        .union(placeholder_df)
        .withColumn("merge_group", _merge_group())
        .groupBy("merge_group")
        .agg(
            call_function("approx_top_k_accumulate", col("pair"), num_counters).alias(
                "sketch"
            ),
            count("pair").alias("all_flows"),
        )
        .agg(
            call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
                "sketch"
            ),
            F.sum("all_flows").alias("all_flows"),
        )
        .select("all_flows", inline(top_pairs))
        .filter(
            isnotnull("item") & (col("count") * threshold_divisor > col("all_flows"))
        )
        .select(
            left(addresses, source_length).alias("src_ip"),
            substr(addresses, source_length + 1).alias("dst_ip"),
            col("count").alias("estimated_flows"),
        )
    )


def sample_flows_by_size(
    records: DataFrame, threshold: int = 100_000, seed: int = 0
) -> DataFrame:
    """Sample each flow with probability ``min(1, bytes / threshold)``.

    Summing ``estimated_bytes`` over any subset of the sample gives an unbiased estimate of that
    subset's bytes. Sampling hashes ``record_id``, so row order and retries do not affect it.
    """
    sample_hash = pmod(xxhash64("record_id", lit(seed)), lit(threshold))
    return (
        records.filter(sample_hash < col("bytes"))
        .select("record_id", "start_ts", "protocol", "src_ip", "dst_ip", "bytes")
        .distinct()
        .withColumn("estimated_bytes", greatest("bytes", lit(threshold)))
    )


def _merge_group() -> Column:
    return pmod(spark_partition_id(), lit(MERGE_GROUPS))
