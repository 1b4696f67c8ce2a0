-- Distinct peers and ports per host and minute.
-- uses: record_ends
SELECT host_ip, end_minute AS minute_start,
    count(DISTINCT peer_ip) FILTER (direction = 'sent') AS out_peers,
    count(DISTINCT peer_ip) FILTER (direction = 'received') AS in_peers,
    out_peers + in_peers - count(DISTINCT peer_ip) AS mutual_peers,
    count(DISTINCT dst_port) FILTER (direction = 'sent') AS out_ports,
    count(DISTINCT dst_port) FILTER (direction = 'received') AS in_ports
FROM record_ends WHERE src_monitored OR dst_monitored GROUP BY 1, 2
