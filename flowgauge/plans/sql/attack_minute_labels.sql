-- Whether a ticket covers each host-minute from the test day on.
-- uses: measurable_host_flows
SELECT keyIp, tstamp, EXISTS (
    FROM incidents WHERE host_ip = keyIp AND tstamp BETWEEN strftime(begin_ts, '%Y-%m-%d-%H:%M')
        AND strftime(coalesce(end_ts, begin_ts), '%Y-%m-%d-%H:%M')) AS label
FROM (SELECT DISTINCT keyIp, tstamp FROM measurable_host_flows WHERE tstamp >= '2024-02-28')
