"""Incremental jobs built on Structured Streaming.

Each run processes the files that have landed since the previous run and then exits, so it works
with any external scheduler. Interrupted runs resume from a checkpoint with exactly-once
semantics, and late data is never dropped. Backlogs are processed in micro-batches limited by
size in bytes or by ``files_per_batch``.
"""
