-- The scope of each feature row.
-- uses: host_flows
SELECT DISTINCT filename, keyIp, tstamp, scope FROM host_flows
