"""Data quality checks for incoming data, loaded tables and cross-layer consistency."""
