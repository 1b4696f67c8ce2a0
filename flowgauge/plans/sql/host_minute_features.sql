-- The 32 features per file, host and minute, with the deviation taken in two passes.
-- uses: host_flows
WITH centred AS (
    SELECT *, (sum(bytes) OVER side // count(*) OVER side)::BIGINT AS m
    FROM host_flows WINDOW side AS (PARTITION BY filename, keyIp, tstamp, is_forward)
), sides AS (
    SELECT filename, keyIp, tstamp, is_forward, count(*) AS n,
        sum(packets) AS packets, sum(bytes) AS bytes,
        sum(bytes) // 60 AS rate, min(bytes) AS smallest, max(bytes) AS largest,
        min(m) AS mean, sqrt(sum((bytes - m)::HUGEINT * (bytes - m)) // count(*)) AS deviation,
        sum(duration_ms) / 1000 AS seconds, sum(duration_ms) / 1000 / count(*) AS mean_seconds,
        count(*) FILTER (duration_ms > 1000) AS long_flows,
        count(*) FILTER (duration_ms <= 1000) AS short_flows,
        count(*) FILTER (bytes < 100) AS tiny,
        count(*) FILTER (bytes BETWEEN 100 AND 499) AS small,
        count(*) FILTER (bytes BETWEEN 500 AND 999) AS medium,
        count(*) FILTER (bytes >= 1000) AS big
    FROM centred GROUP BY ALL
)
SELECT filename, keyIp, tstamp,
    try_cast(coalesce(f.packets, 0) AS BIGINT) AS fPackets,
    try_cast(coalesce(f.bytes, 0) AS BIGINT) AS fBytes,
    try_cast(coalesce(b.packets, 0) AS BIGINT) AS bPackets,
    try_cast(coalesce(b.bytes, 0) AS BIGINT) AS bBytes,
    coalesce(f.smallest, 0) AS minFpktLen, coalesce(f.largest, 0) AS maxFpktLen,
    coalesce(f.mean, 0) AS meanLenFsm, coalesce(f.deviation, 0) AS stdLenFqsm,
    coalesce(b.smallest, 0) AS minBpktLen, coalesce(b.largest, 0) AS maxBpktLn,
    coalesce(b.mean, 0) AS meanLenBsm, coalesce(b.deviation, 0) AS stdLenBqsm,
    coalesce(f.seconds, 0) AS Ftotalduration, coalesce(f.mean_seconds, 0) AS Favgduration,
    coalesce(f.long_flows, 0) AS FcountdurationMore1,
    coalesce(f.short_flows, 0) AS FcountdurationLess1,
    coalesce(b.seconds, 0) AS Btotalduration, coalesce(b.mean_seconds, 0) AS Bavgduration,
    coalesce(b.long_flows, 0) AS BcountdurationMore1,
    coalesce(b.short_flows, 0) AS BcountdurationLess1,
    coalesce(f.tiny, 0) AS fLess100, coalesce(b.tiny, 0) AS bLess100,
    coalesce(f.small, 0) AS fLess500, coalesce(b.small, 0) AS bLess500,
    coalesce(f.medium, 0) AS fLess1000, coalesce(b.medium, 0) AS bLess1000,
    coalesce(f.big, 0) AS fBig1000, coalesce(b.big, 0) AS bBig1000,
    try_cast(coalesce(f.rate, 0) AS BIGINT) AS FavePktPerSecond,
    try_cast(coalesce(b.rate, 0) AS BIGINT) AS BavePktPerSecond,
    coalesce(f.n, 0) AS InnerOneToMulty, coalesce(b.n, 0) AS OutOneToMulty
FROM (FROM sides WHERE is_forward) f
FULL JOIN (FROM sides WHERE NOT is_forward) b USING (filename, keyIp, tstamp)
