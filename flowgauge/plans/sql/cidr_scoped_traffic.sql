-- Traffic of the hosts that are monitored by block or by marker.
-- uses: record_ends, host_networks
SELECT host_ip, network_id, coalesce(n.monitored, false) AS by_block, e.monitored AS by_marker,
    count(*) FILTER (direction = 'sent') AS sent_flows,
    coalesce(sum(bytes) FILTER (direction = 'sent'), 0)::BIGINT AS sent_bytes,
    count(*) FILTER (direction = 'received') AS received_flows,
    coalesce(sum(bytes) FILTER (direction = 'received'), 0)::BIGINT AS received_bytes
FROM record_ends e LEFT JOIN host_networks n USING (host_ip)
WHERE n.monitored OR e.monitored GROUP BY ALL
