"""Structured Streaming versions of the ledger refresh, the current observation
table, the duplication summary and the deduplicated export.

Every stream is checkpointed and writes through ``foreachBatch`` into folders
named by the micro-batch id, so a batch replayed after a restart overwrites
its own output instead of adding to it.
"""
