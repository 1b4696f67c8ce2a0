-- Spearman's rank correlation of every pair of features.
-- uses: feature_values
WITH ranks AS (
    SELECT row_id, feature, rank() OVER (PARTITION BY feature ORDER BY value)
        + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS average_rank
    FROM feature_values
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
    nullif(corr(a.average_rank, b.average_rank), 'NaN'::DOUBLE) AS correlation
FROM ranks a JOIN ranks b ON a.row_id = b.row_id AND a.feature < b.feature GROUP BY ALL
