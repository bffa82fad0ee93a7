"""Order analytics on Spark: from CSV uploads to stored KPI tables, reports and streams."""
