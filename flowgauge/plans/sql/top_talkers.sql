-- The ten busiest inner and outer hosts of each hour.
-- uses: host_minute_features
WITH hosts AS (
    SELECT tstamp[:13] AS hour_label, keyIp,
        if(contains(keyIp, '202.113.') OR contains(keyIp, '59.67.'), 'inner', 'outer') AS scope,
        sum(fBytes)::BIGINT AS sent_bytes, sum(bBytes)::BIGINT AS received_bytes,
        sum(InnerOneToMulty + OutOneToMulty)::BIGINT AS flow_count, sum(fBytes + bBytes) AS volume
    FROM host_minute_features GROUP BY ALL
)
SELECT hour_label, scope, (row_number() OVER (peers ORDER BY volume DESC, keyIp))::INT AS place,
    keyIp, sent_bytes, received_bytes, flow_count,
    volume / nullif(sum(volume) OVER peers, 0) AS share
FROM hosts WINDOW peers AS (PARTITION BY hour_label, scope) QUALIFY place <= 10
