"""Input readers, and helpers for the Parquet and JSON directories that the jobs write."""
