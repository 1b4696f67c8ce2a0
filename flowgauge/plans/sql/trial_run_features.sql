-- The features of the first two pending logs.
-- uses: host_minute_features, unprocessed_lines
SELECT * FROM host_minute_features
WHERE filename IN (SELECT DISTINCT filename FROM unprocessed_lines ORDER BY filename LIMIT 2)
