-- Each flow as inner host, outer host and direction.
-- uses: parsed_flows
SELECT filename, start_ts, protocol, src_ip AS inner_ip, src_port AS inner_port,
    dst_ip AS outer_ip, dst_port AS outer_port, true AS outbound, packets, bytes
FROM parsed_flows WHERE (contains(src_ip, '202.113.') OR contains(src_ip, '59.67.'))
UNION ALL
SELECT filename, start_ts, protocol, dst_ip, dst_port, src_ip, src_port, false, packets, bytes
FROM parsed_flows WHERE NOT (contains(src_ip, '202.113.') OR contains(src_ip, '59.67.'))
