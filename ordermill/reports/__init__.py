"""Reports beyond the daily KPIs: periods, products, orders and customers."""
