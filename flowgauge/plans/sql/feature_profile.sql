-- The distribution of each feature per scope.
-- uses: feature_values
SELECT scope, feature, count(*) AS row_count, count(*) FILTER (value = 0) AS zero_count,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    stddev_pop(value) AS std_value,
    list(value ORDER BY value)[(count(*) * 50 + 99) // 100] AS p50,
    list(value ORDER BY value)[(count(*) * 99 + 99) // 100] AS p99
FROM feature_values GROUP BY scope, feature
