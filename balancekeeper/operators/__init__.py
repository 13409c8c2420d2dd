"""DataFrame-to-DataFrame building blocks of the ledger jobs."""
