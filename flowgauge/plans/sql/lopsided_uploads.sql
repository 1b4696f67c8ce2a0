-- Days on which a monitored host sends an outside host far more than it gets back.
-- uses: record_ends
WITH crossings AS (FROM record_ends WHERE monitored AND src_monitored <> dst_monitored),
days AS (
    SELECT host_ip AS inner_ip, peer_ip AS outer_ip, end_ts::DATE AS flow_date,
        coalesce(sum(bytes) FILTER (direction = 'sent'), 0)::BIGINT AS sent_bytes,
        coalesce(sum(bytes) FILTER (direction = 'received'), 0)::BIGINT AS received_bytes
    FROM crossings GROUP BY ALL
)
SELECT *, (SELECT count(DISTINCT src_ip) FROM crossings WHERE dst_ip = outer_ip) AS inner_senders
FROM days WHERE sent_bytes >= 10000000 AND sent_bytes >= 10 * received_bytes::HUGEINT
