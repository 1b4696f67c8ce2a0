-- The entropy of addresses and ports per five minutes.
-- uses: timed_records
WITH counts AS (
    SELECT end_window AS window_start, field, count(*) AS c,
        c / sum(c) OVER (PARTITION BY end_window, field) AS p
    FROM timed_records UNPIVOT (value FOR field IN (src_ip, dst_ip, src_port, dst_port))
    GROUP BY end_window, field, value
)
SELECT window_start, field, sum(c)::BIGINT AS flow_count, count(*) AS distinct_values,
    abs(sum(p * log2(p))) AS entropy
FROM counts GROUP BY ALL
