-- The earliest time at which each host can be reached from an incident host.
WITH RECURSIVE arrivals AS (
    SELECT host_ip, begin_ts AS arrived, true AS is_origin FROM incidents WHERE host_ip IS NOT NULL
    UNION
    SELECT dst_ip, start_ts, false FROM arrivals JOIN flow_records ON src_ip = host_ip
    WHERE arrived <= start_ts AND protocol = 'TCP' AND dst_port IN ('22', '445', '3389')
        AND packets > 3
)
SELECT host_ip, min(arrived) AS reached_at, bool_or(is_origin) AS is_origin FROM arrivals GROUP BY 1
