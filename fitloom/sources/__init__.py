"""Data sources and sinks: Parquet tables, uploaded files, databases and exports."""
