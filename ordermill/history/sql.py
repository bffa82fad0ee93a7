"""Reference SQL (DuckDB dialect) for the history queries, used by tests to verify the Spark jobs."""

from ordermill.kpis.sql import JOINED_CTE, REVENUE, REVENUE_OR_ZERO


def latest_records_sql(source: str, id_column: str) -> str:
    """Build a subquery selecting each id's rows from its latest upload, plus all null-id rows."""
    return f"""(FROM {source} QUALIFY {id_column} IS NULL
        OR uploaded_at = max(uploaded_at) OVER (PARTITION BY {id_column}))"""


BATCH_ARCHIVE = """
SELECT dataset, source_file, uploaded_at,
       regexp_replace(source_file, '^raw/', 'archive/') AS destination,
       if(uploaded_at < '2025-01-01', 1, 2) AS run_no, count(*) AS row_count
FROM (SELECT 'products' AS dataset, source_file, uploaded_at FROM products
      UNION ALL SELECT 'orders', source_file, uploaded_at FROM shop_orders
      UNION ALL SELECT 'order_items', source_file, uploaded_at FROM order_items)
GROUP BY dataset, source_file, uploaded_at
"""

ORDER_HISTORY_MERGE = """
SELECT * EXCLUDE (source_file),
       if(order_id IS NULL, uploaded_at, min(uploaded_at) OVER same_id) AS first_uploaded_at
FROM shop_orders WINDOW same_id AS (PARTITION BY order_id)
QUALIFY order_id IS NULL OR uploaded_at = max(uploaded_at) OVER same_id
"""

PRODUCT_VERSION_HISTORY = """
WITH states AS (
    FROM products WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, uploaded_at
        ORDER BY category DESC NULLS LAST, brand DESC NULLS LAST,
                 cost DESC NULLS LAST, retail_price DESC NULLS LAST) = 1
),
starts AS (
    FROM states
    QUALIFY row(category, brand, cost, retail_price) IS DISTINCT FROM
            lag(row(category, brand, cost, retail_price))
            OVER (PARTITION BY id ORDER BY uploaded_at)
)
SELECT id, (row_number() OVER in_time)::INT AS version_no, category, brand, cost, retail_price,
       uploaded_at AS valid_from, lead(uploaded_at) OVER in_time AS valid_to
FROM starts WINDOW in_time AS (PARTITION BY id ORDER BY uploaded_at)
"""

CATEGORY_MARGIN_AS_OF = f"""
WITH priced AS (
    SELECT i.created_at, i.sale_price, p.category, p.cost
    FROM (SELECT *, row_number() OVER () AS item_no FROM order_items) i
    JOIN products p ON p.id = i.product_id
    WHERE i.created_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY item_no
        ORDER BY if(p.uploaded_at <= i.created_at, p.uploaded_at, NULL) DESC NULLS LAST,
                 p.uploaded_at, p.category DESC NULLS LAST, p.cost DESC NULLS LAST) = 1
)
SELECT date_trunc('month', created_at)::DATE AS sale_month, category, count(*) AS item_rows,
       {REVENUE} AS revenue, sum(sale_price::DECIMAL(28,2) - cost)::DECIMAL(28,2) AS margin
FROM priced GROUP BY sale_month, category
"""

BATCH_TOUCHED_DATES = """
WITH touches AS (
    SELECT uploaded_at, order_id FROM shop_orders
    UNION SELECT uploaded_at, order_id FROM order_items
    UNION SELECT b.uploaded_at, i.order_id
          FROM order_items b JOIN order_items i ON i.id = b.id AND i.uploaded_at <= b.uploaded_at
    UNION SELECT b.uploaded_at, i.order_id
          FROM products b
          JOIN order_items i ON i.product_id = b.id AND i.uploaded_at <= b.uploaded_at
)
SELECT t.uploaded_at, o.created_at::DATE AS order_date, count(DISTINCT t.order_id) AS touched_orders
FROM touches t JOIN shop_orders o ON o.order_id = t.order_id AND o.uploaded_at <= t.uploaded_at
WHERE o.created_at IS NOT NULL GROUP BY ALL
"""

DAILY_KPI_RESTATEMENTS = f"""
WITH {JOINED_CTE},
steps AS (
    SELECT order_date, known_at, {REVENUE_OR_ZERO} AS added_revenue
    FROM joined WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT *,
       (sum(added_revenue) OVER (PARTITION BY order_date ORDER BY known_at))::DECIMAL(28,2)
           AS revenue_so_far,
       (SELECT count(DISTINCT order_id) FROM joined j
        WHERE j.order_date = s.order_date AND j.known_at <= s.known_at) AS orders_so_far,
       revenue_so_far::DOUBLE / nullif(sum(added_revenue) OVER (PARTITION BY order_date), 0)::DOUBLE
           AS share_of_final
FROM steps s
"""
