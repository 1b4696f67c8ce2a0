-- Long and short flows per file, host and minute.
-- uses: host_minute_features
SELECT filename, keyIp, tstamp, FcountdurationMore1, FcountdurationLess1,
    BcountdurationMore1, BcountdurationLess1
FROM host_minute_features
