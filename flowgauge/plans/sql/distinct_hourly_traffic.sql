-- Traffic per hour and protocol, with each flow counted once.
-- uses: timed_records
SELECT date_trunc('hour', end_ts) AS hour_start, coalesce(protocol, 'UNKNOWN') AS protocol,
    count(*) AS flow_count, coalesce(sum(packets), 0)::BIGINT AS packets,
    coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM (SELECT DISTINCT * EXCLUDE (record_id, filename, flows) FROM timed_records) GROUP BY 1, 2
