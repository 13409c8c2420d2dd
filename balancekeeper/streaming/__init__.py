"""Structured Streaming jobs of the ledger, with checkpointed state and idempotent sinks."""
