-- New, kept and dropped destinations per monitored host and day.
-- uses: timed_records
WITH days AS (
    SELECT src_ip AS host_ip, end_ts::DATE AS flow_date, list(DISTINCT dst_ip) AS today
    FROM timed_records WHERE src_monitored GROUP BY ALL
), compared AS (
    SELECT a.*, coalesce(b.today, []) AS yesterday,
        coalesce((SELECT flatten(list(today)) FROM days c
        WHERE c.host_ip = a.host_ip AND c.flow_date < a.flow_date), []) AS earlier
    FROM days a LEFT JOIN days b ON a.host_ip = b.host_ip AND b.flow_date = a.flow_date - 1
)
SELECT host_ip, flow_date, len(today) AS peers,
    peers - len(list_intersect(today, earlier)) AS new_peers,
    len(list_intersect(today, yesterday)) AS kept_peers,
    len(yesterday) - kept_peers AS dropped_peers
FROM compared
