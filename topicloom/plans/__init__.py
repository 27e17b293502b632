"""Batch jobs. Each reads from and writes to storage locations and is safe to rerun."""
