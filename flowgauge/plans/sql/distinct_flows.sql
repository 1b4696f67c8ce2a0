-- Each decoded flow once, with its number of copies and of files.
SELECT *, count(*) OVER same AS copies, count(DISTINCT filename) OVER same AS file_count
FROM flow_records
WINDOW same AS (PARTITION BY start_ts, duration_ms, protocol, src_ip, src_port, dst_ip, dst_port,
    packets, bytes)
QUALIFY row_number() OVER (same ORDER BY record_id) = 1
