"""Sources and sinks: raw feeds, CSV, Avro, catalog tables and JDBC."""
