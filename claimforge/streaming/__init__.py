"""Structured Streaming jobs: event dedup, windowed and sliding counts, live
counters, claim status, metric windows and continuous claim intake.

Every stream checkpoints its progress under the shared folder and writes
through ``foreachBatch`` into per-batch output folders named by batch id,
so a micro-batch replayed after a restart overwrites its own output instead
of adding to it.  Readers of the sink take the newest row per key.
"""
