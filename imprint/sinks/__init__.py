"""Sinks: published CSV copies, text reports and the ledger store."""
