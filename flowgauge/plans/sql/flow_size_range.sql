-- The smallest and largest flow per file, host and minute.
-- uses: host_minute_features
SELECT filename, keyIp, tstamp, minFpktLen, maxFpktLen, minBpktLen, maxBpktLn
FROM host_minute_features
