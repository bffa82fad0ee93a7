"""Reference SQL (DuckDB dialect) that tests use to verify the streaming jobs' final output."""

from ordermill.history.sql import latest_records_sql
from ordermill.kpis.sql import REVENUE, REVENUE_OR_ZERO
from ordermill.logs.sql import EVENTS
from ordermill.plans.sql import (
    STAGED_ROWS,
    build_latest_sales_sql,
    build_kpi_tables_sql,
)

UPLOAD_TRIGGERED_KPIS = f"""
WITH {STAGED_ROWS},
sales AS {build_latest_sales_sql("staged_items", "staged_orders", "staged_products")}
{build_kpi_tables_sql()}
"""

STREAM_REJECTION_RATES = f"""
WITH {EVENTS},
windows AS (
    SELECT run_ts::DATE - unnest(range(7))::INT AS window_start, dataset, status FROM log_events
    WHERE status IN ('validated', 'rejected', 'error') AND dataset IS NOT NULL
      AND run_ts IS NOT NULL
)
SELECT window_start, dataset, count(*) FILTER (status = 'validated') AS validated_files,
       count(*) FILTER (status = 'rejected') AS rejected_files,
       count(*) FILTER (status = 'error') AS error_files,
       (rejected_files + error_files) / count(*) AS failure_rate
FROM windows GROUP BY window_start, dataset
"""

STREAM_REPLAY_FILTER = (
    "SELECT DISTINCT * EXCLUDE (source_file, uploaded_at) FROM order_items"
)

STREAM_HOURLY_KPIS = f"""
SELECT date_trunc('hour', created_at) AS sale_hour, {REVENUE} AS revenue, count(id) AS items_sold,
       count(DISTINCT order_id) AS total_orders
FROM order_items WHERE created_at IS NOT NULL GROUP BY sale_hour
"""

STREAM_TOP_BRANDS = f"""
WITH brands AS (SELECT id, max(brand) AS brand FROM {latest_records_sql("products", "id")} GROUP BY id),
daily AS (
    SELECT created_at::DATE AS sale_date, brand, {REVENUE_OR_ZERO} AS revenue
    FROM order_items JOIN brands ON brands.id = product_id
    WHERE created_at IS NOT NULL AND brand IS NOT NULL GROUP BY ALL
)
SELECT sale_date,
       row_number() OVER (PARTITION BY sale_date ORDER BY revenue DESC, brand)::INT AS brand_rank,
       brand, revenue
FROM daily QUALIFY brand_rank <= 10
"""

STREAM_ITEMS_WITH_ORDERS = """
SELECT i.order_id, i.id AS order_item_id, product_id, sale_price,
       i.uploaded_at AS item_uploaded_at, o.user_id, o.status AS order_status,
       o.created_at AS order_created_at, o.uploaded_at AS order_uploaded_at
FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
WHERE i.uploaded_at BETWEEN o.uploaded_at - INTERVAL 7 DAY AND o.uploaded_at + INTERVAL 7 DAY
"""

STREAM_ORPHAN_ALERTS = """
SELECT id, order_id, source_file, uploaded_at, uploaded_at + INTERVAL 48 HOUR AS deadline
FROM order_items i
WHERE NOT EXISTS (FROM shop_orders o WHERE o.order_id = i.order_id
                  AND o.uploaded_at <= i.uploaded_at + INTERVAL 48 HOUR)
"""

STREAM_ORDER_STATUS = """
WITH uploads AS (
    SELECT order_id, uploaded_at, max(status) AS latest,
           lag(max(status)) OVER (PARTITION BY order_id ORDER BY uploaded_at) AS before
    FROM shop_orders WHERE order_id IS NOT NULL AND status IS NOT NULL
    GROUP BY order_id, uploaded_at
)
SELECT order_id, latest AS status, before AS previous_status, uploaded_at AS status_since,
       count(*) OVER (PARTITION BY order_id) - 1 AS status_changes
FROM uploads WHERE latest IS DISTINCT FROM before
QUALIFY uploaded_at = max(uploaded_at) OVER (PARTITION BY order_id)
"""
