-- The lines of the text ledger that name a file.
SELECT line_no, trim(split_part(value, '#', 2), ' ') AS filename,
    CASE WHEN regexp_matches(value, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND value >= '0001'
         THEN try_strptime(value[:19], '%Y-%m-%d %H:%M:%S') END AS processed_at,
    nullif(regexp_extract(value, 'within (\d{1,18}) second\(s\)\.$', 1), '')::BIGINT AS elapsed_s
FROM ledger_lines WHERE trim(split_part(value, '#', 2), ' ') <> ''
