"""Sources and sinks: landed tables, the Parquet lake, JDBC and the topics."""
