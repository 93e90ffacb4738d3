"""Structured Streaming jobs: incremental landing, meter de-duplication,
late-tolerant hourly totals and the current demand table.

Every job writes through `foreachBatch` into folders named by micro-batch id,
so a batch replayed after a failure overwrites its own output instead of
adding to it, and the checkpoint records which batches are committed.
"""
