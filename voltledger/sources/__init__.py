"""Data sources for readings: the CSV inbox, the paginated feed, and Parquet extracts."""
