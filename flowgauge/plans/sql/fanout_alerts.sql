-- Sources that contact at least 30 hosts within a clock hour.
WITH contacts AS (
    SELECT src_ip, date_trunc('hour', start_ts) AS hour_start, dst_ip, min(start_ts) AS first_ts
    FROM flow_records GROUP BY ALL
)
SELECT src_ip, hour_start, list(first_ts ORDER BY first_ts)[30] AS alert_ts, count(*) AS peers
FROM contacts GROUP BY ALL HAVING peers >= 30
