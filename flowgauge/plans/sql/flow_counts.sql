-- Flows sent and received per file, host and minute.
-- uses: host_minute_features
SELECT filename, keyIp, tstamp, InnerOneToMulty, OutOneToMulty
FROM host_minute_features
