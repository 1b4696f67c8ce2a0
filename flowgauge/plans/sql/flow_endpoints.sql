-- The address and port at either end of each flow.
-- uses: parsed_flows
SELECT filename, src_ip, src_port, dst_ip, dst_port FROM parsed_flows
