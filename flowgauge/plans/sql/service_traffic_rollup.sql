-- Traffic by day, protocol and service port, with subtotals.
-- uses: timed_records
WITH flows AS (
    SELECT end_ts::DATE AS flow_date, coalesce(upper(protocol), 'UNKNOWN') AS protocol,
        CASE WHEN regexp_full_match(src_port, '[0-9]{1,5}')
            AND regexp_full_match(dst_port, '[0-9]{1,5}')
             THEN least(src_port::INT, dst_port::INT) ELSE -1 END AS service_port,
        src_ip, packets, bytes
    FROM timed_records
)
SELECT CASE WHEN flow_date IS NULL THEN 'all' WHEN protocol IS NULL THEN 'day'
            WHEN service_port IS NULL THEN 'protocol' ELSE 'port' END AS grain,
    flow_date, protocol, service_port,
    count(*) AS flow_count, coalesce(sum(packets), 0)::BIGINT AS packets,
    coalesce(sum(bytes), 0)::BIGINT AS bytes, count(DISTINCT src_ip) AS sources
FROM flows GROUP BY ROLLUP (flow_date, protocol, service_port)
