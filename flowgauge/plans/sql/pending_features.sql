-- The features of the logs that are not committed.
-- uses: host_minute_features, ledger_entries
SELECT * FROM host_minute_features WHERE filename NOT IN (SELECT filename FROM ledger_entries)
