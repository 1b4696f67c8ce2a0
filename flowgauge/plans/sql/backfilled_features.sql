-- The result table after every log has been computed again.
-- uses: host_minute_features, stored_rows, log_lines
FROM host_minute_features
UNION ALL
FROM stored_rows WHERE filename NOT IN (SELECT filename FROM log_lines)
