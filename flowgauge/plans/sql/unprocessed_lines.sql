-- The lines of uncommitted logs.
-- uses: log_lines, ledger_entries
SELECT * FROM log_lines WHERE filename NOT IN (SELECT filename FROM ledger_entries)
