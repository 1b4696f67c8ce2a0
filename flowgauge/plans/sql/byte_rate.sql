-- Bytes per second per file, host and minute.
-- uses: host_minute_features
SELECT filename, keyIp, tstamp, FavePktPerSecond, BavePktPerSecond
FROM host_minute_features
