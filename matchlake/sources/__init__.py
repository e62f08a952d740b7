"""Sources: stored tables, landed match files, the ledger and CSV text."""
