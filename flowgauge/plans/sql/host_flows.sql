-- Each flow once for each of its hosts.
-- uses: parsed_flows
SELECT filename, keyIp,
    strftime(start_ts + to_microseconds(duration_ms * 1000), '%Y-%m-%d-%H:%M') AS tstamp,
    if(contains(keyIp, '202.113.') OR contains(keyIp, '59.67.'), 'inner', 'outer') AS scope,
    keyIp = src_ip AS is_forward, peer_ip, duration_ms, packets, bytes
FROM (SELECT *, src_ip AS keyIp, dst_ip AS peer_ip FROM parsed_flows
      UNION ALL SELECT *, dst_ip, src_ip FROM parsed_flows)
