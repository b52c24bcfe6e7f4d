"""Reading and writing tables: Parquet folders, CSV files, JDBC sources and snapshots."""
