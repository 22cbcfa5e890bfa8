"""Data sources and sinks: Parquet, text files, databases and published snapshots."""
