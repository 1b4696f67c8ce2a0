-- Connections, found by putting all flows between two endpoints in order.
WITH flows AS (
    SELECT DISTINCT *, start_ts + to_microseconds(greatest(duration_ms, 0) * 1000) AS finish,
        list_sort([[src_ip, src_port], [dst_ip, dst_port]]) AS ends
    FROM flow_records
), marked AS (
    SELECT *, start_ts > INTERVAL 60 SECOND + max(finish) OVER (PARTITION BY protocol, ends
        ORDER BY start_ts, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
    FROM flows
), numbered AS (
    SELECT *, count(*) FILTER (opens)
        OVER (PARTITION BY protocol, ends ORDER BY start_ts, record_id)
        AS number
    FROM marked
), opened AS (
    SELECT *, first(numbered) OVER (
        PARTITION BY protocol, ends, number ORDER BY start_ts, record_id) AS opener
    FROM numbered
), sided AS (
    SELECT *, src_ip = opener.src_ip AND src_port IS NOT DISTINCT
        FROM opener.src_port AS from_client
    FROM opened
)
SELECT opener.record_id AS record_id, protocol, opener.src_ip AS client_ip,
    opener.src_port AS client_port, opener.dst_ip AS server_ip, opener.dst_port AS server_port,
    min(start_ts) AS start_ts, max(finish) AS end_ts,
    count(*) FILTER (from_client) AS client_flows,
    coalesce(sum(bytes) FILTER (from_client), 0)::BIGINT AS client_bytes,
    count(*) FILTER (NOT from_client) AS server_flows,
    coalesce(sum(bytes) FILTER (NOT from_client), 0)::BIGINT AS server_bytes
FROM sided GROUP BY 1, 2, 3, 4, 5, 6
