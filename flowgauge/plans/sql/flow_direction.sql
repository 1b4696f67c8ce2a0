-- The direction of each flow for each of its hosts.
-- uses: host_flows
SELECT filename, keyIp, tstamp, peer_ip, is_forward FROM host_flows
