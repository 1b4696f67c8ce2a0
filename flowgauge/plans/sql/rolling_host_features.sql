-- Flows, bytes and destinations of each host over its last 5 and 60 minutes.
-- uses: timed_records
WITH rolled AS (
    SELECT DISTINCT src_ip AS host_ip, end_minute AS minute_start,
        count(*) OVER five AS flows_5, (sum(coalesce(bytes, 0)) OVER five)::BIGINT AS bytes_5,
        count(DISTINCT dst_ip) OVER five AS peers_5,
        count(*) OVER sixty AS flows_60, (sum(coalesce(bytes, 0)) OVER sixty)::BIGINT AS bytes_60,
        count(DISTINCT dst_ip) OVER sixty AS peers_60
    FROM timed_records WHERE src_monitored
    WINDOW five AS (PARTITION BY src_ip ORDER BY end_minute RANGE INTERVAL 4 MINUTE PRECEDING),
        sixty AS (PARTITION BY src_ip ORDER BY end_minute RANGE INTERVAL 59 MINUTE PRECEDING)
)
SELECT *, date_diff('minute', lag(minute_start) OVER (PARTITION BY host_ip ORDER BY minute_start),
    minute_start) - 1 AS idle_minutes
FROM rolled
