-- The runs of five-minute slots without a log.
-- uses: ledger_entries
WITH slots AS (
    SELECT DISTINCT time_bucket(INTERVAL 5 MINUTE,
        try_strptime(regexp_extract(filename, '[0-9]{12}'), '%Y%m%d%H%M')) AS slot
    FROM (SELECT filename FROM ledger_entries UNION SELECT filename FROM flow_lines)
    WHERE starts_with(filename, 'nfcapd')
)
SELECT slot + INTERVAL 5 MINUTE AS gap_start, lead(slot) OVER (ORDER BY slot) AS gap_end,
    date_diff('minute', gap_start, gap_end) // 5 AS missing_slots
FROM slots QUALIFY missing_slots > 0
