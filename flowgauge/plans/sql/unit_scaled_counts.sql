-- Each log's counts under the default and under decimal unit multipliers.
-- uses: checked_lines
WITH flows AS (
    SELECT *, list_transform([packets_written, bytes_written], lambda x:
        x.digits * CASE x.unit WHEN 'M' THEN 1000000 WHEN 'G' THEN 1000000000 ELSE 1 END // x.scale
    ) AS decimal_counts
    FROM checked_lines WHERE reason IS NULL
)
SELECT filename, count(*) AS flow_count,
    count(*) FILTER (packets_written.unit <> '' OR bytes_written.unit <> '') AS suffixed_flows,
    try_cast(sum(packets) AS BIGINT) AS packets, try_cast(sum(bytes) AS BIGINT) AS bytes,
    try_cast(sum(decimal_counts[1]) AS BIGINT) AS decimal_packets,
    try_cast(sum(decimal_counts[2]) AS BIGINT) AS decimal_bytes
FROM flows GROUP BY ALL
