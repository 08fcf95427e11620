"""I/O for Parquet, CSV, JDBC, bucketed and versioned tables, and scratch folders."""
