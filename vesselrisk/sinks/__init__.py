"""Writers for result tables, logs and the landing ledger."""
