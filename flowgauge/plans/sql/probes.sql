-- The TCP flows of one to three packets.
-- uses: timed_records
FROM timed_records WHERE protocol = 'TCP' AND packets BETWEEN 1 AND 3
