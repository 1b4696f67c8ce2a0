-- Monitored hosts that contact one address and port at a steady pace.
-- uses: timed_records
WITH gaps AS (
    SELECT *, epoch_us(start_ts) - epoch_us(lag(start_ts) OVER (
        PARTITION BY src_ip, dst_ip, dst_port ORDER BY start_ts)) AS gap
    FROM (SELECT DISTINCT src_ip, dst_ip, dst_port, start_ts FROM timed_records
          WHERE src_monitored AND dst_port IS NOT NULL)
), periods AS (
    SELECT src_ip, dst_ip, dst_port, list(gap ORDER BY gap)[(count(gap) + 1) // 2] AS period
    FROM gaps WHERE gap IS NOT NULL GROUP BY ALL
)
SELECT src_ip, dst_ip, dst_port, count(*) AS contacts,
    count(*) FILTER (abs(gap - period) * 10 <= period) AS steady_gaps,
    min(period) / 1000000 AS period_s, min(start_ts) AS first_ts, max(start_ts) AS last_ts
FROM gaps JOIN periods USING (src_ip, dst_ip, dst_port)
GROUP BY ALL HAVING contacts >= 10 AND steady_gaps * 5 >= count(gap) * 4
