"""Sources and sinks: Parquet tables, JDBC farm databases, JSON documents."""
