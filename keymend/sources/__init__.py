"""Table readers and writers for Parquet directories, catalog schemas, databases and scratch storage."""
