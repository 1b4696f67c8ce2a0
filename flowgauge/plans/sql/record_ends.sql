-- Each decoded record as seen by its sender and by its receiver.
-- uses: timed_records
SELECT *, src_ip AS host_ip, dst_ip AS peer_ip, src_monitored AS monitored, 'sent' AS direction
FROM timed_records
UNION ALL
SELECT *, dst_ip, src_ip, dst_monitored, 'received' FROM timed_records
