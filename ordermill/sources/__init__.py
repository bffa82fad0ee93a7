"""Input readers for Parquet tables, staged CSV files and log folders."""
