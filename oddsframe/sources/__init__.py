"""Sources and sinks: Parquet tables, landed JSON documents and CSV exports."""
