"""Sources and sinks: Parquet (the system of record), CSV deliveries, JDBC tables and the catalog."""
