-- Minutes far above the median of the host's previous 30 active ones.
-- uses: sent_minutes
WITH histories AS (
    SELECT *, list(sent_bytes) OVER (
        PARTITION BY host_ip ORDER BY minute_start ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS h
    FROM sent_minutes QUALIFY len(h) >= 10
), medians AS (SELECT *, list_sort(h)[(len(h) + 1) // 2] AS median_bytes FROM histories)
SELECT host_ip, minute_start, sent_bytes, median_bytes,
    list_sort(list_transform(h, lambda x: abs(x - median_bytes)))[(len(h) + 1) // 2] AS mad_bytes
FROM medians WHERE sent_bytes - median_bytes > 10 * greatest(mad_bytes, 1)
