"""Reading and writing tables: declared schemas, versioned Parquet snapshots and JDBC."""
