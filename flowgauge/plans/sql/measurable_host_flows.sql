-- The sound monitored records, once for each of their hosts.
-- uses: record_ends
SELECT host_ip AS keyIp, strftime(end_ts, '%Y-%m-%d-%H:%M') AS tstamp,
    host_ip = src_ip AS is_forward, duration_ms, packets, bytes
FROM record_ends
WHERE (src_monitored OR dst_monitored) AND duration_ms >= 0 AND packets >= 0 AND bytes >= 0
