"""Reference SQL (DuckDB dialect) that tests use to verify the output of the Spark jobs."""

from ordermill.history.sql import latest_records_sql
from ordermill.ingest.sql import FILE_VALIDATION_CTE, TYPED_ROWS_CTE
from ordermill.kpis.sql import MEAN_PRICE, RETURN_RATE, REVENUE, ROUNDED_RETURN_RATE

STAGED_ROWS = f"""{TYPED_ROWS_CTE},
staged_products AS (FROM typed WHERE dataset = 'products'),
staged_orders AS (FROM typed WHERE dataset = 'orders'),
staged_items AS (FROM typed WHERE dataset = 'order_items')"""


def build_sales_sql(items: str, orders: str, products: str, basis: str = "o") -> str:
    """Build a subquery joining the three sources, attributed by order (``o``) or item (``i``)."""
    return f"""(
    SELECT i.id, i.order_id, i.sale_price, p.category, {basis}.user_id,
           {basis}.created_at::DATE::VARCHAR AS order_date,
           ({basis}.status IS NOT DISTINCT FROM 'returned')::INT AS returned
    FROM {items} i JOIN {orders} o ON o.order_id = i.order_id
    JOIN {products} p ON p.id = i.product_id
    WHERE {basis}.created_at IS NOT NULL
)"""


def build_latest_sales_sql(items: str, orders: str, products: str) -> str:
    return build_sales_sql(
        latest_records_sql(items, "id"),
        latest_records_sql(orders, "order_id"),
        latest_records_sql(products, "id"),
    )


def build_kpi_tables_sql(rate_expr: str = RETURN_RATE) -> str:
    """Build a query that computes both KPI tables from a preceding ``sales`` CTE."""
    return f"""
SELECT 'category' AS kpi_table, order_date, category AS row_key, {REVENUE} AS revenue,
       {MEAN_PRICE} AS avg_order_value, {rate_expr} AS return_rate, NULL::BIGINT AS total_orders,
       NULL::BIGINT AS total_items_sold, NULL::BIGINT AS unique_customers
FROM sales WHERE category IS NOT NULL GROUP BY order_date, category
UNION ALL
SELECT 'order', order_date, 'daily_summary', {REVENUE}, NULL, {rate_expr},
       count(DISTINCT order_id), count(id), count(DISTINCT user_id)
FROM sales GROUP BY order_date
"""


_TABLES = ("order_items", "shop_orders", "products")
_STALE_TABLES = [
    f"(FROM {table} WHERE uploaded_at < '2025-01-01')" for table in _TABLES
]

STAGING_VALIDATION_RUN = f"""
WITH {FILE_VALIDATION_CTE}
SELECT path, dataset, status, target, record_count FROM files
"""

AUDIT_LOG = f"""
WITH {STAGED_ROWS},
orphans AS (
    SELECT 'orders' AS reference FROM staged_items ANTI JOIN staged_orders USING (order_id)
    UNION ALL
    SELECT 'products' FROM staged_items i ANTI JOIN staged_products p ON p.id = i.product_id
)
SELECT status AS event, dataset, path AS file, NULL::VARCHAR AS reference,
       if(status = 'validated', 'info', 'error') AS level, NULL::VARCHAR AS target,
       NULL::BIGINT AS invalid_count
FROM files
UNION ALL SELECT 'moved', dataset, path, NULL, 'info', target, NULL FROM files WHERE readable
UNION ALL SELECT 'no_files_found', dataset, NULL, NULL, 'info', NULL, NULL
          FROM expected ANTI JOIN files USING (dataset)
UNION ALL SELECT 'invalid_references', 'order_items', NULL, reference, 'error', NULL, count(*)
          FROM orphans WHERE (SELECT count(DISTINCT dataset) FROM typed) = 3 GROUP BY reference
"""

KPI_TRANSFORM_RUN = (
    f"WITH sales AS {build_sales_sql(*_TABLES)} {build_kpi_tables_sql()}"
)

ITEM_BASIS_TRANSFORM_RUN = f"WITH sales AS {build_sales_sql(*_TABLES, basis='i')} {build_kpi_tables_sql(ROUNDED_RETURN_RATE)}"

STAGED_FILES_TO_KPIS = f"""
WITH {STAGED_ROWS},
sales AS {build_sales_sql("staged_items", "staged_orders", "staged_products")}
{build_kpi_tables_sql()}
"""

WORKFLOW_RESTART = f"""
WITH {FILE_VALIDATION_CTE},
placed AS (
    SELECT s.path, record_count,
           CASE WHEN status = 'validated'
                 AND (SELECT count(DISTINCT dataset) FROM files WHERE record_count > 0) = 3
                THEN 'archive' ELSE coalesce("zone", 'staging') END AS place
    FROM staged_files s LEFT JOIN files USING (path)
)
SELECT path, place AS "zone", if(place = 'staging', path, place || path[8:]) AS location,
       if(place = 'archive', record_count, 0) AS history_rows
FROM placed
"""

ARCHIVE_RESTORE = f"""
WITH {FILE_VALIDATION_CTE}
SELECT path, dataset, uploaded_at,
       CASE WHEN status = 'validated'
             AND (SELECT count(DISTINCT dataset) FROM files WHERE record_count > 0) = 3
            THEN 'archive' ELSE "zone" END AS "zone",
       strlen(content) AS size_bytes, sha256(content) AS sha256
FROM files WHERE readable
"""

INCREMENTAL_KPIS = (
    f"WITH sales AS {build_latest_sales_sql(*_TABLES)} {build_kpi_tables_sql()}"
)

KPI_BACKFILL = f"""
WITH sales AS (
    SELECT *, false AS backfilled FROM {build_latest_sales_sql(*_STALE_TABLES)}
    UNION ALL SELECT *, true FROM {build_latest_sales_sql(*_TABLES)}
)
SELECT category, order_date, {REVENUE} AS daily_revenue, {MEAN_PRICE} AS avg_order_value,
       {RETURN_RATE} AS avg_return_rate, backfilled
FROM sales
WHERE category IS NOT NULL AND backfilled = (order_date BETWEEN '2024-12-25' AND '2025-03-31')
GROUP BY category, order_date, backfilled
"""
