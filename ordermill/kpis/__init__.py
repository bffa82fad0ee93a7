"""Build the sales fact table, compute KPIs from it and publish them as tables and files."""
