-- The stored rows of committed files.
-- uses: stored_rows, ledger_entries
SELECT * FROM stored_rows WHERE filename IN (SELECT filename FROM ledger_entries)
