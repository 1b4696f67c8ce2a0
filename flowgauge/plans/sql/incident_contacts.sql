-- The flows and peers of each ticket's host while the incident lasted.
-- uses: record_ends
WITH contacts AS (
    SELECT incident_id, peer_ip, count(*) AS n, coalesce(sum(bytes), 0) AS volume
    FROM incidents i
    JOIN (SELECT DISTINCT record_id, host_ip, peer_ip, start_ts, end_ts, bytes FROM record_ends) f
        USING (host_ip)
    WHERE f.end_ts >= i.begin_ts AND (i.end_ts IS NULL OR f.start_ts <= i.end_ts) GROUP BY ALL
)
SELECT incident_id, coalesce(sum(n), 0)::BIGINT AS flow_count,
    coalesce(sum(volume), 0)::BIGINT AS bytes, count(peer_ip) AS peers,
    first(peer_ip ORDER BY volume DESC, peer_ip) AS top_peer
FROM incidents LEFT JOIN contacts USING (incident_id) GROUP BY ALL
