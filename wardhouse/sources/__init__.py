"""Data sources and sinks: CSV files, the warehouse, and scratch space on shared storage."""
