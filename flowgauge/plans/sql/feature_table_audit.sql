-- The laws that stored feature rows break.
WITH checked AS (
    SELECT filename, keyip AS keyIp, tstamp,
        count(*) OVER (PARTITION BY filename, keyip, tstamp) > 1 AS repeated_key,
        strftime(try_strptime(tstamp, '%Y-%m-%d-%H:%M'), '%Y-%m-%d-%H:%M')
            IS DISTINCT FROM tstamp AS bad_minute,
        len(list_filter(features, lambda x: x < 0 OR NOT isfinite(x))) > 0 AS negative,
        fless100::HUGEINT + fless500 + fless1000 + fbig1000 <> inneronetomulty
            OR bless100::HUGEINT + bless500 + bless1000 + bbig1000 <> outonetomulty AS size_buckets,
        fcountdurationmore1::HUGEINT + fcountdurationless1 <> inneronetomulty
            OR bcountdurationmore1::HUGEINT + bcountdurationless1 <> outonetomulty
            AS duration_classes,
        minfpktlen > meanlenfsm OR meanlenfsm > maxfpktlen
            OR minbpktlen > meanlenbsm OR meanlenbsm > maxbpktln AS size_order,
        (inneronetomulty > 0 AND meanlenfsm <> fbytes // nullif(inneronetomulty, 0))
            OR (outonetomulty > 0 AND meanlenbsm <> bbytes // nullif(outonetomulty, 0)) AS mean,
        favepktpersecond <> fbytes // 60 OR bavepktpersecond <> bbytes // 60 AS rate
    FROM (SELECT *, list_value(*COLUMNS(* EXCLUDE (filename, keyip, tstamp))) AS features
          FROM stored_features)
)
SELECT filename, keyIp, tstamp, rule_name, count(*) AS row_count
FROM checked UNPIVOT (broken FOR rule_name IN (
    repeated_key, bad_minute, negative, size_buckets, duration_classes, size_order, mean, rate))
WHERE broken GROUP BY ALL
