-- Total and mean duration per file, host and minute.
-- uses: host_minute_features
SELECT filename, keyIp, tstamp, Ftotalduration, Favgduration, Btotalduration, Bavgduration
FROM host_minute_features
