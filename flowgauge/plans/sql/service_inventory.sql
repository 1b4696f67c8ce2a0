-- The services of monitored hosts that have answered a connection.
-- uses: two_way_connections
WITH offered AS (
    SELECT *, server_flows > 0 AS replied,
        NOT (contains(client_ip, '202.113.') OR contains(client_ip, '59.67.')) AS from_outside
    FROM two_way_connections LEFT JOIN host_roles ON host_ip = server_ip
    WHERE protocol IN ('TCP', 'UDP') AND server_port IS NOT NULL AND server_ip <> client_ip
        AND (contains(server_ip, '202.113.') OR contains(server_ip, '59.67.'))
)
SELECT server_ip, protocol, server_port, host_role,
    count(*) FILTER (replied) AS answered, count(*) FILTER (NOT replied) AS unanswered,
    count(DISTINCT client_ip) FILTER (replied) AS clients,
    count(DISTINCT client_ip) FILTER (replied AND from_outside) AS outside_clients,
    min(start_ts) FILTER (replied) AS first_ts, max(end_ts) FILTER (replied) AS last_ts
FROM offered GROUP BY ALL HAVING answered > 0
