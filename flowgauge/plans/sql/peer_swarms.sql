-- Hosts joined by chains of UDP flows between high ports.
WITH RECURSIVE links AS (
    SELECT src_ip, dst_ip FROM flow_records
    WHERE protocol = 'UDP' AND src_ip <> dst_ip
        AND regexp_full_match(src_port, '[0-9]{1,5}') AND try_cast(src_port AS INT) >= 1024
        AND regexp_full_match(dst_port, '[0-9]{1,5}') AND try_cast(dst_port AS INT) >= 1024
), edges AS (FROM links UNION SELECT dst_ip, src_ip FROM links),
reachable AS (
    SELECT src_ip AS host_ip, src_ip AS origin FROM edges
    UNION
    SELECT dst_ip, origin FROM reachable JOIN edges ON src_ip = host_ip WHERE origin < dst_ip
)
SELECT host_ip, swarm, count(*) OVER members AS swarm_size,
    count(*) FILTER (contains(host_ip, '202.113.') OR contains(host_ip, '59.67.')) OVER members
        AS monitored_members
FROM (SELECT host_ip, min(origin) AS swarm FROM reachable GROUP BY ALL)
WINDOW members AS (PARTITION BY swarm)
