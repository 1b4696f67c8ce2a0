"""Service inventory, and frequent itemset mining over the services that hosts use."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    element_at,
    inline,
    isnotnull,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from flowgauge.functions.addresses import LAST_WELL_KNOWN_PORT, is_monitored, parse_port
from flowgauge.operators.skew import salted_join
from flowgauge.settings import DEFAULT_SITE, Site
from flowgauge.storage import checkpoint, checkpoint_with_metrics


def service_inventory(
    connections: DataFrame, host_roles: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """List the TCP and UDP ports on which monitored hosts have answered another host.

    ``connections`` holds bidirectional connections. Client counts and timestamps cover answered
    connections only, so unanswered scans neither create a service nor count as usage. Connections
    are pre-aggregated per client, which spreads a busy service over all tasks.
    """
    service_keys = ["server_ip", "protocol", "server_port"]
    has_reply = col("server_flows") > 0
    was_served = col("answered") > 0
    services_df = (
        connections.filter(
            col("protocol").isin("TCP", "UDP") & isnotnull("server_port")
        )
        .filter(
            is_monitored("server_ip", site) & (col("server_ip") != col("client_ip"))
        )
        .groupBy(*service_keys, "client_ip")
        .agg(
            count_if(has_reply).alias("answered"),
            count_if(~has_reply).alias("unanswered"),
            F.min(when(has_reply, col("start_ts"))).alias("first_ts"),
            F.max(when(has_reply, col("end_ts"))).alias("last_ts"),
        )
        .groupBy(*service_keys)
        .agg(
            F.sum("answered").alias("answered"),
            F.sum("unanswered").alias("unanswered"),
            count_if(was_served).alias("clients"),
            count_if(was_served & ~is_monitored("client_ip", site)).alias(
                "outside_clients"
            ),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    roles_df = host_roles.select(col("host_ip").alias("server_ip"), "host_role")
    inventory_df = services_df.filter(col("clients") > 0).join(
        roles_df, "server_ip", "left"
    )
    return inventory_df.select(
        *service_keys, "host_role", *services_df.drop(*service_keys).columns
    )


def frequent_port_sets(
    records: DataFrame, max_size: int = 4, min_hosts: int = 5, min_percent: int = 1
) -> DataFrame:
    """Find frequent itemsets of up to ``max_size`` services used by the same source hosts.

    A service is a protocol with a well-known destination port, such as ``TCP/443``. An itemset must
    be used by at least ``min_hosts`` hosts and ``min_percent`` of the hosts that use any service.

    As in Apriori, only frequent itemsets are extended, one service at a time. A scanner that probes
    a thousand ports therefore adds no candidates of its own, and itemsets larger than ``max_size``
    are never generated. Hosts with identical services are aggregated into one weighted basket.
    """
    is_well_known = parse_port("dst_port", max_digits=4).between(
        1, LAST_WELL_KNOWN_PORT
    )
    host_services_df = checkpoint(
        records.filter(isnotnull("protocol") & is_well_known)
        .select("src_ip", concat_ws("/", "protocol", "dst_port").alias("service"))
        .distinct()
    )
    total_hosts = host_services_df.select("src_ip").distinct().count()
    is_frequent = col("host_count") >= max(
        min_hosts, math.ceil(total_hosts * min_percent / 100)
    )
    frequent_services_df = (
        host_services_df.groupBy("service")
        .agg(count("*").alias("host_count"))
        .filter(is_frequent)
    )
    baskets_df = _build_baskets(
        salted_join(
            host_services_df,
            frequent_services_df,
            ["service"],
            ["src_ip"],
            "host_count",
            heaviest=total_hosts,
        )
    )
    itemset_dfs = []
    for _ in range(max_size):
        baskets_df, basket_count = checkpoint_with_metrics(baskets_df, count("*"))
        candidates_df = baskets_df.select(
            "*", posexplode("rest").alias("at", "service")
        ).select(
            array_append("services", col("service")).alias("services"),
            F.slice("rest", col("at") + 2, size("rest")).alias("rest"),
            "hosts",
        )
        frequent_itemsets_df = checkpoint(
            candidates_df.groupBy("services")
            .agg(F.sum("hosts").alias("host_count"), count("*").alias("rows"))
            .filter(is_frequent)
        )
        itemset_dfs.append(frequent_itemsets_df)
        baskets_df = _prune_candidates(
            candidates_df, frequent_itemsets_df, heaviest=basket_count
        )
    return reduce(DataFrame.unionByName, itemset_dfs).select(
        "services",
        "host_count",
        (col("host_count") / max(total_hosts, 1)).alias("support"),
    )


def _build_baskets(host_services: DataFrame) -> DataFrame:
    """Build one basket per distinct service list, starting with an empty ``services`` itemset.

    ``rest`` holds the sorted services that can extend the itemset, and is bounded by the number of
    well-known ports per protocol. ``hosts`` is the number of hosts that share the basket.
    """
    return (
        host_services.groupBy("src_ip")
        .agg(sort_array(collect_list("service")).alias("rest"))
        .groupBy("rest")
        .agg(count("*").alias("hosts"))
        .withColumn("services", array().cast("array<string>"))
    )


def _prune_candidates(
    candidates: DataFrame, frequent_itemsets: DataFrame, heaviest: int
) -> DataFrame:
    """Keep the frequent candidates and restrict ``rest`` to services that can extend them.

    Itemset A+x can be extended by y only if A+y is also frequent.
    """
    prefix = F.slice("services", 1, size("services") - 1)
    siblings_df = (
        frequent_itemsets.groupBy(prefix.alias("stem"))
        .agg(
            collect_list(struct("services", "rows")).alias("members"),
            collect_list(element_at("services", -1)).alias("siblings"),
        )
        .select(inline("members"), "siblings")
    )
    return (
        salted_join(
            candidates, siblings_df, ["services"], ["rest"], "rows", heaviest=heaviest
        )
        .groupBy("services", array_intersect("rest", "siblings").alias("rest"))
        .agg(F.sum("hosts").alias("hosts"))
    )
