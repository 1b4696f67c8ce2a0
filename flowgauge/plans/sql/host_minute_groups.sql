-- The number of flows behind each feature row.
-- uses: host_flows
SELECT filename, keyIp, tstamp, count(*) AS flow_count FROM host_flows GROUP BY ALL
