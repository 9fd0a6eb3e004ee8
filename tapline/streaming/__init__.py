"""Structured Streaming jobs: ledger state kept up to date as reports arrive."""
