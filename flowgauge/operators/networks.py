"""Traffic aggregations by CIDR block."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    min_by,
    regexp_extract,
    sequence,
    shiftright,
    struct,
    when,
)

from flowgauge.functions.addresses import (
    IPV4_BITS,
    ipv4_to_long,
    long_to_ipv4,
    is_monitored,
)
from flowgauge.functions.numbers import narrow, total, wide_total
from flowgauge.functions.rows import explode_endpoints, pushdown_barrier
from flowgauge.operators.skew import MAX_BROADCAST_ROWS, broadcast_if_small
from flowgauge.settings import DEFAULT_SITE, Site
from flowgauge.storage import checkpoint_with_metrics

# Octet-aligned prefix lengths, most specific first.
OCTET_PREFIX_LENGTHS = (32, 24, 16, 8)


class CidrIndex:
    """Longest-prefix-match index over the CIDR blocks in a ``networks`` table.

    A range join would compare every address with every block. Instead, each block is expanded
    into at most 256 octet-aligned prefixes (/8, /16, /24 or /32). Each prefix maps to its most
    specific block, with ties broken by the lowest ``network_id``. A lookup then takes four
    equi-joins that each match at most one row. Blocks that are not valid IPv4 are ignored.

    The prefixes are broadcast if there are at most ``max_broadcast_rows`` of them. Otherwise the
    /24 and /32 levels use shuffle joins; the /8 and /16 levels can never exceed 65,536 rows.
    """

    def __init__(
        self, networks: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
    ) -> None:
        self._prefixes, prefix_count = checkpoint_with_metrics(
            _expand_to_octet_prefixes(networks), count("*")
        )
        self.is_broadcast = prefix_count <= max_broadcast_rows

    def locate(self, df: DataFrame, address_col: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the network ID for ``address_col``, or null if none matches."""
        joined_df = df.withColumn("number", ipv4_to_long(address_col))
        for length in OCTET_PREFIX_LENGTHS:
            join_key = f"prefix_{length}"
            lookup_df = self._prefixes.filter(col("level") == length).select(
                col("prefix").alias(join_key),
                col("network_id").alias(f"match_{length}"),
            )
            if self.is_broadcast or length <= 16:
                lookup_df = broadcast(lookup_df)
            joined_df = joined_df.withColumn(
                join_key, shiftright("number", IPV4_BITS - length)
            )
            joined_df = joined_df.join(lookup_df, join_key, "left")
        longest_match = coalesce(
            *(f"match_{length}" for length in OCTET_PREFIX_LENGTHS)
        )
        return joined_df.select(*df.columns, longest_match.alias(output_col))


def _expand_to_octet_prefixes(networks: DataFrame) -> DataFrame:
    def extract_cidr_part(group: int) -> Column:
        return regexp_extract("cidr", r"\A([^/]*)/0*([12]?\d|3[012])\z", group)

    length, level = col("length"), col("level")
    network_bits = call_function("shiftright", col("base"), IPV4_BITS - length)
    prefix_count = call_function("shiftleft", lit(1), level - length)
    return (
        networks.select(
            "network_id",
            ipv4_to_long(extract_cidr_part(1)).alias("base"),
            extract_cidr_part(2).try_cast("int").alias("length"),
        )
        .withColumn("level", greatest(ceil(length / 8) * 8, lit(8)).cast("int"))
        .withColumn("first", network_bits * prefix_count)
        .withColumn(
            "prefix", explode(sequence("first", col("first") + prefix_count - 1))
        )
        .groupBy("level", "prefix")
        .agg(min_by("network_id", struct(-length, "network_id")).alias("network_id"))
    )


def cidr_scoped_traffic(
    records: DataFrame, networks: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Aggregate traffic for hosts that are monitored by CIDR block, by marker, or by both.

    Rows where ``by_block`` and ``by_marker`` differ are hosts the substring match misclassifies.
    """
    is_sent = col("sent")
    host_traffic_df = (
        records.select("bytes", explode_endpoints())
        .groupBy("host_ip")
        .agg(
            count_if(is_sent).alias("sent_flows"),
            narrow(wide_total("bytes", is_sent)).alias("sent_bytes"),
            count_if(~is_sent).alias("received_flows"),
            narrow(wide_total("bytes", ~is_sent)).alias("received_bytes"),
        )
    )
    return (
        CidrIndex(networks)
        .locate(host_traffic_df, "host_ip", "network_id")
        .join(
            broadcast_if_small(networks.select("network_id", "monitored")),
            "network_id",
            "left",
        )
        .select(
            "host_ip",
            "network_id",
            coalesce("monitored", lit(False)).alias("by_block"),
            is_monitored("host_ip", site).alias("by_marker"),
            *host_traffic_df.columns[1:],
        )
        .filter(col("by_block") | col("by_marker"))
    )


def network_traffic_matrix(
    records: DataFrame,
    networks: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Sum flows, packets and bytes per network pair. Unmatched addresses have a null network."""

    def aggregate_traffic(df: DataFrame, *keys: str) -> DataFrame:
        volume_aggs = (wide_total(name).alias(name) for name in ("packets", "bytes"))
        return df.groupBy(*keys).agg(
            total("flow_count").alias("flow_count"), *volume_aggs
        )

    index = CidrIndex(networks, max_broadcast_rows)
    traffic_df = records.withColumn("flow_count", lit(1))
    if not index.is_broadcast:
        traffic_df = aggregate_traffic(traffic_df, "src_ip", "dst_ip")
    for endpoint in ("src", "dst"):
        traffic_df = index.locate(
            traffic_df, f"{endpoint}_ip", f"{endpoint}_network_id"
        )
    matrix_df = aggregate_traffic(traffic_df, "src_network_id", "dst_network_id")
    for endpoint in ("src", "dst"):
        network_names_df = networks.select(
            col("network_id").alias(f"{endpoint}_network_id"),
            col("network_name").alias(f"{endpoint}_network_name"),
        )
        matrix_df = matrix_df.join(network_names_df, f"{endpoint}_network_id", "left")
    return matrix_df.select(
        "src_network_id",
        "dst_network_id",
        "src_network_name",
        "dst_network_name",
        "flow_count",
        narrow("packets").alias("packets"),
        narrow("bytes").alias("bytes"),
    )


def heavy_prefixes(records: DataFrame, threshold_divisor: int = 200) -> DataFrame:
    """Find hierarchical heavy hitters among IPv4 source hosts and /24, /16 and /8 blocks.

    A prefix is reported if its ``residual_flows`` are at least 1 / ``threshold_divisor`` of all
    flows with an IPv4 source. Residual flows exclude those of more specific reported prefixes,
    so a block is not reported just because it contains a heavy hitter.
    """
    source_counts_df = (
        records.groupBy("src_ip")
        .agg(count("*").alias("flow_count"))
        .select(pushdown_barrier(ipv4_to_long("src_ip")).alias("base"), "flow_count")
        .filter(isnotnull("base"))
    )
    level_df, total_flows = checkpoint_with_metrics(
        source_counts_df, total("flow_count")
    )
    level_df = level_df.withColumn("unexplained", col("flow_count"))
    is_heavy_hitter = col("residual_flows") * threshold_divisor >= total_flows
    heavy_hitter_dfs = []
    for length in OCTET_PREFIX_LENGTHS:
        mask = -1 << (IPV4_BITS - length)
        level_df = (
            level_df.groupBy(col("base").bitwiseAND(mask).alias("base"))
            .agg(
                F.sum("flow_count").alias("flow_count"),
                F.sum("unexplained").alias("residual_flows"),
            )
            .withColumn(
                "unexplained", when(is_heavy_hitter, 0).otherwise(col("residual_flows"))
            )
        )
        heavy_hitter_dfs.append(
            level_df.filter(is_heavy_hitter).select(
                concat(long_to_ipv4(col("base")), lit(f"/{length}")).alias("prefix"),
                lit(length).alias("prefix_length"),
                "flow_count",
                "residual_flows",
            )
        )
    return reduce(DataFrame.unionByName, heavy_hitter_dfs)
