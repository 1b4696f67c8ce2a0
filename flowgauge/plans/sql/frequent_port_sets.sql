-- Combinations of up to four well-known services that enough hosts use.
WITH RECURSIVE used AS (
    SELECT DISTINCT src_ip, protocol || '/' || dst_port AS service FROM flow_records
    WHERE protocol IS NOT NULL AND regexp_full_match(dst_port, '[0-9]{1,4}')
        AND try_cast(dst_port AS INT) BETWEEN 1 AND 1023
), hosts AS (SELECT count(DISTINCT src_ip) FROM used),
common AS (FROM used QUALIFY count(*)
    OVER (PARTITION BY service) >= greatest(5, (FROM hosts) / 100)),
combinations AS (
    SELECT src_ip, [service] AS services FROM common
    UNION ALL
    SELECT src_ip, list_append(services, service) FROM combinations JOIN common USING (src_ip)
    WHERE service > services[-1] AND len(services) < 4
)
SELECT services, count(*) AS host_count, count(*) / (FROM hosts) AS support
FROM combinations GROUP BY services HAVING host_count >= 5 AND host_count * 100 >= (FROM hosts)
