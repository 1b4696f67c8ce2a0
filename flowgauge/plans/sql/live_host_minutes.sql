-- The host-minute totals once every record has been streamed.
-- uses: merged_host_minute_features
SELECT keyIp, tstamp, fPackets, fBytes, bPackets, bBytes, maxFpktLen, maxBpktLn,
    InnerOneToMulty, OutOneToMulty
FROM merged_host_minute_features
