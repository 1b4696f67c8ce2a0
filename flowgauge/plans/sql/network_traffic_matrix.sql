-- Traffic between each pair of networks.
-- uses: host_networks
SELECT s.network_id AS src_network_id, d.network_id AS dst_network_id,
    s.network_name AS src_network_name, d.network_name AS dst_network_name,
    count(*) AS flow_count, coalesce(sum(packets), 0)::BIGINT AS packets,
    coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM flow_records
LEFT JOIN host_networks s ON s.host_ip = src_ip
LEFT JOIN host_networks d ON d.host_ip = dst_ip
GROUP BY ALL
