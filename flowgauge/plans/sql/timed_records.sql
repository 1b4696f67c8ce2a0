-- The decoded records with their end time and whether each endpoint is monitored.
SELECT *, start_ts + to_microseconds(duration_ms * 1000) AS end_ts,
    date_trunc('minute', end_ts) AS end_minute,
    time_bucket(INTERVAL 5 MINUTE, end_ts) AS end_window,
    (contains(src_ip, '202.113.') OR contains(src_ip, '59.67.')) AS src_monitored,
    (contains(dst_ip, '202.113.') OR contains(dst_ip, '59.67.')) AS dst_monitored
FROM flow_records
