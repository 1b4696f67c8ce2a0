-- Bytes per monitored host and minute, with each flow spread over its duration.
-- uses: record_ends
WITH flows AS (FROM record_ends WHERE monitored AND bytes > 0),
spread AS (
    SELECT *, unnest(range(date_trunc('minute', start_ts), end_ts, INTERVAL 1 MINUTE))
        AS minute_start
    FROM flows WHERE duration_ms BETWEEN 1 AND 86400000
), shares AS (
    SELECT host_ip, direction, minute_start, bytes / (duration_ms * 1000) * date_diff('microsecond',
        greatest(start_ts, minute_start), least(end_ts, minute_start + INTERVAL 1 MINUTE)) AS part
    FROM spread
    UNION ALL
    SELECT host_ip, direction, end_minute, bytes FROM flows
    WHERE duration_ms NOT BETWEEN 1 AND 86400000
)
SELECT host_ip, minute_start, sum(if(direction = 'sent', part, 0)) AS sent_bytes,
    sum(if(direction = 'received', part, 0)) AS received_bytes
FROM shares GROUP BY ALL
