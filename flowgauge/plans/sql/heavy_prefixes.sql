-- Source prefixes with at least one in 200 flows that no reported part explains.
-- uses: ipv4_hosts
WITH flows AS (
    SELECT octets, count(*) OVER () AS n FROM flow_records JOIN ipv4_hosts ON host_ip = src_ip
),
hosts AS (SELECT *, count(*) OVER (PARTITION BY octets) * 200 >= n AS by_32 FROM flows),
c_blocks AS (
    SELECT *, count(*) FILTER (NOT by_32) OVER (PARTITION BY octets[:3]) * 200 >= n AS by_24
    FROM hosts
), b_blocks AS (
    SELECT *, count(*) FILTER (NOT (by_32 OR by_24))
        OVER (PARTITION BY octets[:2]) * 200 >= n AS by_16
    FROM c_blocks
), levels AS (
    SELECT octets, n, unnest([4, 3, 2, 1]) AS kept,
        unnest([false, by_32, by_32 OR by_24, by_32 OR by_24 OR by_16]) AS explained
    FROM b_blocks
)
SELECT array_to_string(list_resize(octets[:kept], 4, 0), '.') || '/' || (kept * 8) AS prefix,
    kept * 8 AS prefix_length, count(*) AS flow_count,
    count(*) FILTER (NOT explained) AS residual_flows
FROM levels GROUP BY 1, 2 HAVING residual_flows * 200 >= min(n)
