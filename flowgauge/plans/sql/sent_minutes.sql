-- The bytes that each monitored host sent in each of its active minutes.
-- uses: timed_records
SELECT src_ip AS host_ip, end_minute AS minute_start, sum(bytes)::BIGINT AS sent_bytes
FROM timed_records WHERE src_monitored AND bytes > 0 GROUP BY ALL
