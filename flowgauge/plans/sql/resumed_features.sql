-- The result table after a restart.
-- uses: committed_features, pending_features
FROM committed_features UNION ALL FROM pending_features
