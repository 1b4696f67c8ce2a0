-- The state of each file known to the folder, the ledger or the result table.
-- uses: ledger_entries
WITH folder AS (SELECT filename FROM log_files WHERE is_file AND starts_with(filename, 'nfcapd')),
known AS (FROM folder UNION SELECT filename FROM ledger_entries
          UNION SELECT filename FROM stored_features),
facts AS (
    SELECT filename, filename IN (FROM folder) AS in_folder,
        filename IN (SELECT filename FROM ledger_entries) AS in_ledger,
        (SELECT count(*) FROM stored_features s WHERE s.filename = known.filename) AS stored_rows
    FROM known
)
SELECT filename, in_folder, stored_rows,
    CASE WHEN in_ledger THEN if(stored_rows > 0, 'committed', 'committed_empty')
         WHEN in_folder THEN if(stored_rows > 0, 'interrupted', 'pending')
         ELSE 'orphaned' END AS file_state
FROM facts
