-- The Kolmogorov-Smirnov distance of each feature from the day before, per scope.
-- uses: feature_values
WITH dated AS (
    SELECT *, try_strptime(tstamp, '%Y-%m-%d-%H:%M') AS minute_start FROM feature_values
    WHERE strftime(minute_start, '%Y-%m-%d-%H:%M') = tstamp
), paired AS (
    SELECT minute_start::DATE + days_later AS feature_date, scope, feature, value, days_later
    FROM dated, (VALUES (0), (1)) later(days_later)
), shares AS (
    SELECT feature_date, scope, feature,
        count(*) FILTER (days_later = 0) OVER everything AS row_count,
        count(*) FILTER (days_later = 1) OVER everything AS previous_count,
        count(*) FILTER (days_later = 0) OVER so_far / row_count
            - count(*) FILTER (days_later = 1) OVER so_far / previous_count AS gap
    FROM paired
    WINDOW everything AS (PARTITION BY feature_date, scope, feature),
        so_far AS (PARTITION BY feature_date, scope, feature ORDER BY value)
)
SELECT feature_date, scope, feature, row_count, previous_count, max(abs(gap)) AS drift
FROM shares WHERE row_count > 0 AND previous_count > 0 GROUP BY ALL
