"""Structured Streaming jobs: continuous panel, ledger ingest and attempt audit."""
