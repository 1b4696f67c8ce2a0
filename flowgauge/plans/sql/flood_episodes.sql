-- Runs of minutes in which a host is probed by at least 15 sources.
-- uses: probes
WITH flooded AS (
    SELECT dst_ip, end_minute, count(DISTINCT src_ip) AS n FROM probes GROUP BY ALL HAVING n >= 15
), openings AS (
    SELECT dst_ip, end_minute AS first_minute FROM flooded a ANTI JOIN flooded b
        ON a.dst_ip = b.dst_ip AND b.end_minute = a.end_minute - INTERVAL 1 MINUTE
), episodes AS (
    SELECT dst_ip, end_minute, n, max(first_minute) AS first_minute
    FROM flooded JOIN openings USING (dst_ip) WHERE first_minute <= end_minute GROUP BY ALL
)
SELECT dst_ip AS victim_ip, first_minute, max(end_minute) AS last_minute, count(*) AS probes,
    count(DISTINCT src_ip) AS sources, max(n) AS peak_sources,
    coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM probes JOIN episodes USING (dst_ip, end_minute) GROUP BY ALL
