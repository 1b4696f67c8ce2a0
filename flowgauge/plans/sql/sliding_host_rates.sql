-- What each monitored host sent in each five-minute window that starts on a minute.
-- uses: timed_records
SELECT src_ip AS host_ip, end_minute - to_minutes(back) AS window_start,
    count(*) AS flow_count, coalesce(sum(packets), 0)::BIGINT AS packets,
    coalesce(sum(bytes), 0)::BIGINT AS bytes, coalesce(sum(bytes), 0) / 300 AS bytes_per_second
FROM (SELECT *, unnest(range(5)) AS back FROM timed_records WHERE src_monitored) GROUP BY 1, 2
