-- TCP flows without a counterpart within five seconds.
WITH tcp AS (
    SELECT DISTINCT record_id, start_ts, src_ip, src_port, dst_ip, dst_port FROM flow_records
    WHERE protocol = 'TCP' AND src_port IS NOT NULL AND dst_port IS NOT NULL
)
FROM tcp a ANTI JOIN tcp b
    ON a.src_ip = b.dst_ip AND a.src_port = b.dst_port AND a.dst_ip = b.src_ip
    AND a.dst_port = b.src_port AND a.record_id <> b.record_id
    AND abs(epoch_us(a.start_ts) - epoch_us(b.start_ts)) <= 5000000
