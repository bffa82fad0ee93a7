"""Storage layer: versioned Parquet tables and scratch space in the shared checkpoint folder."""
