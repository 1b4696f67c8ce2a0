-- Line counts per log, and whether they agree with its summaries.
-- uses: log_lines, checked_lines
WITH frames AS (
    SELECT filename, count(*) AS line_count,
        count(*) FILTER (NOT regexp_matches(value, '^( *$|Date flow start|Summary:)'))
            AS body_count,
        try_cast(sum(nullif(regexp_extract(
            value, '^Summary: total flows: ([0-9]{1,18})([^0-9]|$)', 1), '')::BIGINT) AS BIGINT
        ) AS declared_flows
    FROM log_lines GROUP BY ALL
), checks AS (
    SELECT filename, count(*) AS monitored, count(reason) AS rejected FROM checked_lines
        GROUP BY ALL
)
SELECT filename, line_count, body_count, coalesce(monitored, 0) AS monitored_count,
    coalesce(monitored - rejected, 0) AS valid_count, coalesce(rejected, 0) AS rejected_count,
    declared_flows, coalesce(declared_flows = body_count, false) AS complete
FROM frames LEFT JOIN checks USING (filename)
