-- The valid monitored lines as typed flows.
-- uses: checked_lines
SELECT filename, start_ts, duration_ms, protocol, src_ip, src_port, dst_ip, dst_port,
    packets, bytes, flows
FROM checked_lines WHERE reason IS NULL
