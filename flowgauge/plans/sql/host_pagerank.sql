-- PageRank after 20 iterations.
WITH RECURSIVE edges AS (
    SELECT *, count(*) OVER (PARTITION BY src_ip) AS fan
    FROM (SELECT DISTINCT src_ip, dst_ip FROM flow_records WHERE src_ip <> dst_ip)
), hosts AS (
    SELECT host_ip, count(*) FILTER (NOT sends) AS in_degree, count(*) FILTER (sends) AS out_degree,
        count(*) OVER () AS n
    FROM (SELECT src_ip AS host_ip, true AS sends FROM edges UNION ALL SELECT dst_ip, false
        FROM edges)
    GROUP BY host_ip
), scores AS (
    SELECT 0 AS step, *, 1 / n AS score FROM hosts
    UNION ALL
    SELECT step + 1, host_ip, in_degree, out_degree, n, 0.15::DOUBLE / n
        + 0.85::DOUBLE * (coalesce(inflow, 0) + sum(if(out_degree = 0, score, 0)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT dst_ip, sum(score / fan) AS inflow FROM scores JOIN edges ON src_ip = host_ip
            GROUP BY 1
    ) ON dst_ip = host_ip
    WHERE step < 20
)
SELECT host_ip, score, in_degree, out_degree FROM scores WHERE step = 20
