"""Reading and writing tables: raw records, Parquet tables, exports and loads."""
