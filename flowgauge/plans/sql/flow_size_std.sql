-- The deviation of flow sizes per file, host and minute.
-- uses: host_minute_features
SELECT filename, keyIp, tstamp, stdLenFqsm, stdLenBqsm
FROM host_minute_features
