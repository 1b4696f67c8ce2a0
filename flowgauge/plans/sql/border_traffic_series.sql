-- Inbound, outbound and internal traffic per collector and five minutes.
-- uses: parsed_flows
WITH flows AS (
    SELECT *, (contains(src_ip, '202.113.') OR contains(src_ip, '59.67.')) AS from_inside,
        (contains(dst_ip, '202.113.') OR contains(dst_ip, '59.67.')) AS to_inside
    FROM (SELECT 'text' AS collector, * FROM parsed_flows
          UNION ALL BY NAME SELECT 'decoded' AS collector, * FROM flow_records)
)
SELECT collector,
    time_bucket(INTERVAL 5 MINUTE, start_ts + to_microseconds(duration_ms * 1000)) AS window_start,
    if(from_inside, if(to_inside, 'internal', 'outbound'), 'inbound') AS direction,
    count(*) AS flow_count, coalesce(sum(packets), 0)::BIGINT AS packets,
    coalesce(sum(bytes), 0)::BIGINT AS bytes, coalesce(sum(bytes), 0) * 8 / 300 AS bits_per_second,
    list_unique(flatten(list([if(from_inside, src_ip, NULL), if(to_inside, dst_ip, NULL)])))::BIGINT
        AS inner_hosts
FROM flows WHERE from_inside OR to_inside GROUP BY 1, 2, 3
