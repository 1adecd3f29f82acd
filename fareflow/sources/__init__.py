"""Reading and writing the project's tables: Parquet folders, catalog layers, JDBC and HTTP."""
