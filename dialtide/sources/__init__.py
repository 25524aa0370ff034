"""Source table readers and result writers for Parquet, catalog tables, JDBC and delimited text."""
