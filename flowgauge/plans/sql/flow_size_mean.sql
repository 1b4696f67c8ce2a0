-- The mean flow size per file, host and minute.
-- uses: host_minute_features
SELECT filename, keyIp, tstamp, meanLenFsm, meanLenBsm
FROM host_minute_features
