"""Sources and sinks: input tables, landed CSV files, JDBC and warehouse storage."""
