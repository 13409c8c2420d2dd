"""Readers and writers of the ledger's logs, messages, archives and SQL table."""
