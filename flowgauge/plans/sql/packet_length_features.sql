-- Packet length statistics, with the deviation taken in two passes.
-- uses: record_ends
WITH flows AS (
    SELECT host_ip, end_minute AS minute_start, direction, packets AS p, bytes / packets AS x,
        sum(bytes) OVER side / sum(packets) OVER side AS mean
    FROM record_ends WHERE monitored AND packets > 0 AND bytes >= 0
    WINDOW side AS (PARTITION BY host_ip, end_minute, direction)
)
SELECT host_ip, minute_start, direction, sum(p)::BIGINT AS packets,
    sum(p) / 60 AS packets_per_second, min(x) AS min_length, max(x) AS max_length,
    min(mean) AS mean_length,
    if(sum(p * (x - mean) ^ 2) / sum(p) < 1e-6, 0, sqrt(sum(p * (x - mean) ^ 2) / sum(p)))
        AS std_length,
    sum(if(x < 100, p, 0))::BIGINT AS under_100,
    sum(if(x >= 100 AND x < 500, p, 0))::BIGINT AS under_500,
    sum(if(x >= 500 AND x < 1000, p, 0))::BIGINT AS under_1000,
    sum(if(x >= 1000, p, 0))::BIGINT AS from_1000
FROM flows GROUP BY ALL
