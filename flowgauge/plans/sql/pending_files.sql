-- The uncommitted logs in the folder, with their line counts.
-- uses: ledger_entries
SELECT filename, modified_at, count(value) AS line_count,
    count(*) FILTER (contains(value, '202.113.') OR contains(value, '59.67.')) AS monitored_count
FROM log_files LEFT JOIN flow_lines USING (filename)
WHERE is_file AND starts_with(filename, 'nfcapd')
    AND filename NOT IN (SELECT filename FROM ledger_entries)
GROUP BY ALL
