"""Batch jobs: which tables are written, in which order, and how reruns stay idempotent."""
