-- The most flows that each monitored host had open, counted at every start.
-- uses: record_ends
WITH flows AS (
    SELECT DISTINCT host_ip, record_id, start_ts, end_ts FROM record_ends
    WHERE monitored AND duration_ms > 0
), levels AS (
    SELECT host_ip, a.record_id, a.start_ts, count(*) AS open_flows
    FROM flows a JOIN flows b USING (host_ip)
    WHERE b.start_ts <= a.start_ts AND a.start_ts < b.end_ts GROUP BY ALL
)
SELECT host_ip, count(*) AS flow_count, max(open_flows) AS peak_flows,
    first(start_ts ORDER BY open_flows DESC, start_ts) AS peak_at
FROM levels GROUP BY ALL
