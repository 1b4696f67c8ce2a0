-- The committed files, each once.
-- uses: ledger_entries
SELECT DISTINCT filename FROM ledger_entries
