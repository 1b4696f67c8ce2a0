-- Each monitored host's periods of activity.
-- uses: timed_records
WITH marked AS (
    SELECT *, start_ts > INTERVAL 300 SECOND
        + lag(start_ts) OVER (PARTITION BY src_ip ORDER BY start_ts) AS opens
    FROM timed_records WHERE src_monitored
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY src_ip ORDER BY start_ts) AS number
    FROM marked
)
SELECT src_ip AS host_ip, min(start_ts) AS first_ts, max(start_ts) AS last_ts,
    count(*) AS flow_count, coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM numbered GROUP BY src_ip, number
