"""Reading the export and the loaded tables, Parquet storage, and the JDBC connector."""
