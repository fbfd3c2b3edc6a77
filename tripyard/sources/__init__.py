"""Readers and writers for CSV and Parquet files, the data lake, warehouse tables and relational databases."""
