"""Sinks: the Parquet warehouse, audit report tables, snapshots and CSV exports."""
