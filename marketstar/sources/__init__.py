"""Sources and sinks: landed responses, Parquet tables, CSV snapshots, topics and JDBC."""
