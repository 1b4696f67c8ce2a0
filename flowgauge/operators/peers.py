"""Per-host peer analysis: exact peer counts, daily churn and host similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lag,
    when,
)

from flowgauge.functions import clock
from flowgauge.functions.addresses import is_monitored, has_monitored_endpoint
from flowgauge.functions.rows import explode_records, record
from flowgauge.operators.skew import top_n_per_group, salted_join
from flowgauge.settings import DEFAULT_SITE, Site
from flowgauge.storage import checkpoint

# Bit flags for the roles that an address or port can have relative to a host.
_OUT_PEER = 1
_IN_PEER = 2
_OUT_PORT = 4
_IN_PORT = 8


def distinct_peer_counts(records: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Count distinct peers and destination ports in each direction, per host and flow end minute.

    The first aggregation builds a role bitmask for each value, and the second counts values by
    role. The first also groups by value, so a host with millions of peers is spread over all tasks.
    """
    exploded_roles = explode_records(
        record(host_ip="src_ip", value="dst_ip", role=_OUT_PEER),
        record(host_ip="dst_ip", value="src_ip", role=_IN_PEER),
        record(host_ip="src_ip", value="dst_port", role=_OUT_PORT),
        record(host_ip="dst_ip", value="dst_port", role=_IN_PORT),
    )
    role_masks = {
        "out_peers": _OUT_PEER,
        "in_peers": _IN_PEER,
        "mutual_peers": _OUT_PEER | _IN_PEER,
        "out_ports": _OUT_PORT,
        "in_ports": _IN_PORT,
    }
    roles = col("roles")
    return (
        records.filter(has_monitored_endpoint(site))
        .withColumn(
            "minute_start",
            clock.micros_to_timestamp(clock.flow_end_window(clock.MINUTE)),
        )
        .select("minute_start", exploded_roles)
        .filter(isnotnull("value"))
        .groupBy("host_ip", "minute_start", "value")
        .agg(bit_or("role").alias("roles"))
        .groupBy("host_ip", "minute_start")
        .agg(
            *(
                count_if(roles.bitwiseAND(m) == m).alias(name)
                for name, m in role_masks.items()
            )
        )
    )


def daily_peer_churn(records: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Count total, new, retained and dropped destinations per monitored host and day.

    Retained and dropped counts are relative to the previous calendar day. Both windows are ordered
    by day and run after the flows have been reduced to one row per partition key and day.
    """
    previous_day = col("day") - clock.DAY
    last_seen = lag("day").over(Window.partitionBy("host_ip", "dst_ip").orderBy("day"))
    host_window = Window.partitionBy("host_ip").orderBy("day")
    previous_day_peers = when(
        lag("day").over(host_window) == previous_day, lag("peers").over(host_window)
    ).otherwise(0)
    return (
        records.filter(is_monitored("src_ip", site))
        .select(
            col("src_ip").alias("host_ip"),
            "dst_ip",
            clock.flow_end_window(clock.DAY).alias("day"),
        )
        .distinct()
        .withColumn("last_seen", last_seen)
        .groupBy("host_ip", "day")
        .agg(
            count("*").alias("peers"),
            count_if(isnull("last_seen")).alias("new_peers"),
            count_if(col("last_seen") == previous_day).alias("kept_peers"),
        )
        .select(
            "host_ip",
            clock.micros_to_date("day").alias("flow_date"),
            "peers",
            "new_peers",
            "kept_peers",
            (previous_day_peers - col("kept_peers")).alias("dropped_peers"),
        )
    )


def similar_hosts(
    records: DataFrame,
    site: Site = DEFAULT_SITE,
    max_senders: int = 100,
    min_shared: int = 2,
    top_n: int = 5,
) -> DataFrame:
    """Find the ``top_n`` most similar hosts for each monitored host, based on rare destinations.

    An external destination is rare if at most ``max_senders`` monitored hosts sent to it; popular
    destinations do not distinguish hosts. Similarity is the Jaccard index of two hosts' rare
    destinations, of which they must share at least ``min_shared``.

    The self-join is keyed on rare destinations, so each contact matches fewer than
    ``max_senders`` others and the cost stays linear in the number of contacts.
    """
    contacts_df = checkpoint(_get_rare_contacts(records, site, max_senders))
    set_sizes_df = (
        contacts_df.groupBy("host_ip")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_shared)
    )
    shared_contacts_df = contacts_df.filter(col("senders") > 1)
    hosts_df = salted_join(
        shared_contacts_df, set_sizes_df, ["host_ip"], ["dst_ip"], "size"
    )
    other_hosts_df = hosts_df.select(
        "dst_ip", col("host_ip").alias("other_ip"), col("size").alias("other_size")
    )
    shared_count = col("shared")
    scored_pairs_df = (
        hosts_df.join(other_hosts_df, "dst_ip")
        .filter(col("host_ip") < col("other_ip"))
        .groupBy(
            "host_ip", "other_ip", (col("size") + col("other_size")).alias("sizes")
        )
        .agg(count("*").alias("shared"))
        .filter(shared_count >= min_shared)
        .select(
            explode_records(
                record(host_ip="host_ip", other_ip="other_ip"),
                record(host_ip="other_ip", other_ip="host_ip"),
            ),
            shared_count,
            (shared_count / (col("sizes") - shared_count)).alias("similarity"),
        )
    )
    top_df = top_n_per_group(
        scored_pairs_df, ["host_ip"], [desc("similarity"), "other_ip"], top_n
    )
    return top_df.select("host_ip", "place", "other_ip", "shared", "similarity")


def _get_rare_contacts(records: DataFrame, site: Site, max_senders: int) -> DataFrame:
    contacts_df = (
        records.filter(is_monitored("src_ip", site) & ~is_monitored("dst_ip", site))
        .select(col("src_ip").alias("host_ip"), "dst_ip")
        .distinct()
    )
    # max_senders + 1 rows are enough to rule out a destination, so drop the rest to avoid skew.
    return (
        top_n_per_group(contacts_df, ["dst_ip"], ["host_ip"], max_senders + 1)
        .withColumn("senders", count("*").over(Window.partitionBy("dst_ip")))
        .filter(col("senders") <= max_senders)
        .drop("place")
    )
