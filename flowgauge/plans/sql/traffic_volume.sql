-- Packets and bytes per file, host and minute.
-- uses: host_minute_features
SELECT filename, keyIp, tstamp, fPackets, fBytes, bPackets, bBytes
FROM host_minute_features
