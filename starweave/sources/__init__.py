"""Where data lives: stored Parquet tables, the layered operational store, JDBC databases."""
