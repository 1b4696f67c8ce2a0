-- Cases of overlapping alerts per host, matched with tickets.
-- uses: scan_detection, flood_episodes, beaconing_pairs, lopsided_uploads
WITH found(kind, host_ip, first_ts, last_ts) AS (
    SELECT kind, src_ip, window_start, window_start + INTERVAL 5 MINUTE FROM scan_detection
    UNION ALL
    SELECT 'flood', victim_ip, first_minute, last_minute + INTERVAL 1 MINUTE FROM flood_episodes
    UNION ALL
    SELECT 'beacon', dst_ip, first_ts, last_ts FROM beaconing_pairs
    UNION ALL
    SELECT 'exfiltration', outer_ip, flow_date, flow_date + INTERVAL 1 DAY FROM lopsided_uploads
), openings AS (
    SELECT DISTINCT host_ip, first_ts AS case_start FROM found a
    WHERE NOT EXISTS (
        FROM found b
        WHERE b.host_ip = a.host_ip AND b.first_ts < a.first_ts AND b.last_ts >= a.first_ts
    )
), cases AS (
    SELECT a.host_ip, case_start, max(last_ts) AS case_end, count(*) AS alerts,
        list_sort(list(DISTINCT kind)) AS kinds
    FROM found a ASOF JOIN openings o ON a.host_ip = o.host_ip AND first_ts >= case_start
    GROUP BY ALL
)
SELECT coalesce(c.host_ip, i.host_ip) AS host_ip, case_start, case_end, alerts, kinds, incident_id,
    CASE WHEN incident_id IS NULL THEN 'unticketed' WHEN alerts IS NULL THEN 'missed'
        ELSE 'confirmed' END AS outcome
FROM cases c FULL JOIN incidents i
    ON c.host_ip = i.host_ip AND begin_ts <= case_end AND coalesce(end_ts, 'infinity') >= case_start
