-- The five monitored hosts most alike in their uncommon destinations.
-- uses: timed_records
WITH uncommon AS (
    FROM (SELECT DISTINCT src_ip, dst_ip FROM timed_records WHERE src_monitored
        AND NOT dst_monitored)
    QUALIFY count(*) OVER (PARTITION BY dst_ip) <= 100
), sized AS (SELECT *, count(*) OVER (PARTITION BY src_ip) AS size FROM uncommon),
pairs AS (
    SELECT a.src_ip AS host_ip, b.src_ip AS other_ip, count(*) AS shared,
        count(*) / (min(a.size + b.size) - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.dst_ip = b.dst_ip AND a.src_ip <> b.src_ip
    GROUP BY ALL HAVING shared >= 2
)
SELECT host_ip,
    (row_number() OVER (PARTITION BY host_ip ORDER BY similarity DESC, other_ip))::INT AS place,
    other_ip, shared, similarity
FROM pairs QUALIFY place <= 5
