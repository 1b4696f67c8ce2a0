-- The tag under which each log's text output is filed.
-- uses: log_lines
SELECT DISTINCT filename, coalesce(string_split(filename, '.')[-2], filename) AS batch
    FROM log_lines
