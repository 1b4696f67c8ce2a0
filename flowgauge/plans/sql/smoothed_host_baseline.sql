-- The fading baseline, summed over each host's whole history.
-- uses: sent_minutes
SELECT host_ip, a.minute_start, a.sent_bytes,
    sum(b.sent_bytes / 10 * pow(0.9, date_diff('minute', b.minute_start, a.minute_start)))
        AS baseline
FROM sent_minutes a JOIN sent_minutes b USING (host_ip)
WHERE b.minute_start <= a.minute_start GROUP BY ALL
