"""Input sources: log directories, the ledger and the site's Parquet tables."""
