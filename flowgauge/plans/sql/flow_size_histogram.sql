-- Flows by size per file, host and minute.
-- uses: host_minute_features
SELECT filename, keyIp, tstamp, fLess100, fLess500, fLess1000, fBig1000,
    bLess100, bLess500, bLess1000, bBig1000
FROM host_minute_features
