"""Sources and sinks: parquet tables, the task folder and the partitioned execution log."""
