"""Output sinks: Parquet tables, append-only logs, text files and the console."""
