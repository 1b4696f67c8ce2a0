-- Mean, 95th-percentile and peak rate over all 288 windows of a subnet's day.
-- uses: record_ends
WITH active AS (
    SELECT regexp_replace(host_ip, '[.][^.]*$', '') AS subnet, end_ts::DATE AS flow_date, direction,
        end_window, sum(bytes) * 8 / 300 AS rate
    FROM record_ends WHERE monitored AND bytes > 0 GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(flow_date::TIMESTAMP, flow_date + INTERVAL 1 DAY, INTERVAL 5 MINUTE))
        AS end_window
    FROM (SELECT DISTINCT subnet, flow_date, direction FROM active)
), rates AS (
    SELECT grid.*, coalesce(rate, 0) AS rate
    FROM grid LEFT JOIN active USING (subnet, flow_date, direction, end_window)
)
SELECT subnet, flow_date, direction, avg(rate) AS mean_bps,
    list(rate ORDER BY rate)[274] AS p95_bps,
    max(rate) AS peak_bps, first(end_window ORDER BY rate DESC, end_window) AS peak_start
FROM rates GROUP BY ALL
