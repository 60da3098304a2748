"""Storage for Parquet tables, findings and exports, using Spark's built-in writers."""
