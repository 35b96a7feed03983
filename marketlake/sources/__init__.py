"""Sources and sinks: Parquet tables, landed CSV files and intraday lines."""
