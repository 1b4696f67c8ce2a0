-- The stored features per host and hour.
SELECT keyip AS keyIp, tstamp[:13] AS hour_label, count(DISTINCT tstamp) AS active_minutes,
    sum(s.fpackets)::BIGINT AS fPackets, sum(s.fbytes)::BIGINT AS fBytes,
    sum(s.bpackets)::BIGINT AS bPackets, sum(s.bbytes)::BIGINT AS bBytes,
    coalesce(min(s.minfpktlen) FILTER (s.inneronetomulty > 0), 0) AS minFpktLen,
    coalesce(max(s.maxfpktlen) FILTER (s.inneronetomulty > 0), 0) AS maxFpktLen,
    if(sum(s.inneronetomulty) > 0, sum(s.fbytes) // sum(s.inneronetomulty), 0)::BIGINT
        AS meanLenFsm,
    coalesce(min(s.minbpktlen) FILTER (s.outonetomulty > 0), 0) AS minBpktLen,
    coalesce(max(s.maxbpktln) FILTER (s.outonetomulty > 0), 0) AS maxBpktLn,
    if(sum(s.outonetomulty) > 0, sum(s.bbytes) // sum(s.outonetomulty), 0)::BIGINT AS meanLenBsm,
    sum(s.ftotalduration) AS Ftotalduration, sum(s.btotalduration) AS Btotalduration,
    sum(s.inneronetomulty)::BIGINT AS InnerOneToMulty, sum(s.outonetomulty)::BIGINT AS OutOneToMulty
FROM (SELECT DISTINCT * FROM stored_features) s GROUP BY 1, 2
