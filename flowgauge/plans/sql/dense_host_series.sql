-- Sixty minutes of bytes and flows for each monitored host and active hour.
WITH stored AS (
    SELECT DISTINCT *, try_strptime(tstamp, '%Y-%m-%d-%H:%M') AS minute_start FROM stored_features
    WHERE (contains(keyip, '202.113.') OR contains(keyip, '59.67.'))
        AND strftime(minute_start, '%Y-%m-%d-%H:%M') = tstamp
), grid AS (
    SELECT *, unnest(range(hour_start, hour_start + INTERVAL 1 HOUR, INTERVAL 1 MINUTE))
        AS minute_start
    FROM (SELECT DISTINCT keyip, date_trunc('hour', minute_start) AS hour_start FROM stored)
), cells AS (
    SELECT keyip, hour_start, minute_start, coalesce(sum(fbytes), 0)::BIGINT AS sent,
        coalesce(sum(bbytes), 0)::BIGINT AS received,
        coalesce(sum(inneronetomulty + outonetomulty), 0)::BIGINT AS flows
    FROM grid LEFT JOIN stored USING (keyip, minute_start) GROUP BY ALL
)
SELECT keyip AS host_ip, hour_start, list(sent ORDER BY minute_start) AS sent_bytes,
    list(received ORDER BY minute_start) AS received_bytes,
    list(flows ORDER BY minute_start) AS flow_counts
FROM cells GROUP BY ALL
