-- Each monitored line with its typed fields and its first defect, if any.
-- uses: monitored_lines
WITH words AS (
    SELECT *, list_filter(string_split(value, ' '), lambda w: w <> '' AND NOT contains(w, '->'))
        AS w
    FROM monitored_lines
), tokens AS (
    SELECT filename, value, string_split(trim(array_to_string(
        list_transform(w, lambda x: CASE WHEN x IN ('M', 'G') THEN x ELSE ' ' || x END), ''), ' '),
            ' ') AS t
    FROM words
), numbers AS (
    -- A number is kept as its digits without the point, the matching power of ten, and its unit.
    SELECT *, list_transform([t[3], t[7], t[8], t[9]], lambda x: CASE
        WHEN regexp_full_match(x, '[0-9]+([.][0-9]+)?[MG]?') THEN {
            digits: try_cast(regexp_replace(x, '[^0-9]', '', 'g') AS HUGEINT),
            scale: try_cast('1' || repeat('0', length(regexp_extract(x, '[.]([0-9]+)', 1)))
                AS HUGEINT),
            unit: regexp_extract(x, '[MG]')} END) AS n
    FROM tokens
), fields AS (
    SELECT filename, value, t, n,
        CASE WHEN regexp_full_match(t[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND t[1] >= '0001'
              AND regexp_full_match(t[2], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?')
             THEN try_cast(t[1] || ' ' || t[2][:15] AS TIMESTAMP) END AS start_ts,
        CASE WHEN n[1].unit = ''
             THEN try_cast((n[1].digits * 2000 + n[1].scale) // (2 * n[1].scale) AS BIGINT)
        END AS duration_ms,
        t[4] AS protocol,
        split_part(t[5], ':', 1) AS src_ip, split_part(t[5], ':', 2) AS src_port,
        split_part(t[6], ':', 1) AS dst_ip, split_part(t[6], ':', 2) AS dst_port,
        list_transform(n[2:], lambda x: try_cast(CASE
            WHEN x.unit = 'M' THEN x.digits * 1024 // x.scale
            WHEN x.unit = 'G' THEN x.digits * 1048576 // x.scale
            WHEN x.scale = 1 THEN x.digits END AS BIGINT)) AS counts
    FROM numbers
)
SELECT * EXCLUDE (t, n, counts), counts[1] AS packets, counts[2] AS bytes, counts[3] AS flows,
    n[2] AS packets_written, n[3] AS bytes_written,
    CASE WHEN t IS NULL OR len(t) NOT IN (8, 9) THEN 'token_count'
         WHEN start_ts IS NULL THEN 'start'
         WHEN duration_ms IS NULL OR epoch_us(start_ts) + duration_ms::HUGEINT * 1000
              >= epoch_us(TIMESTAMP '10000-01-01') THEN 'duration'
         WHEN '' IN (src_ip, src_port, dst_ip, dst_port) THEN 'endpoint'
         WHEN counts[1] IS NULL OR counts[2] IS NULL THEN 'count' END AS reason
FROM fields
