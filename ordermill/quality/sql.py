"""Reference SQL (DuckDB dialect) for the quality queries, used to verify the Spark jobs in tests."""

from ordermill.datasets import DATASETS
from ordermill.kpis.sql import JOINED_BY_ITEM_CTE

DATASET_READINESS = """
WITH arrivals AS (
    SELECT uploaded_at, 'products' AS dataset FROM products
    UNION ALL SELECT uploaded_at, 'orders' FROM shop_orders
    UNION ALL SELECT uploaded_at, 'order_items' FROM order_items
)
SELECT uploaded_at,
       count(*) FILTER (dataset = 'products') AS product_rows,
       count(*) FILTER (dataset = 'orders') AS order_rows,
       count(*) FILTER (dataset = 'order_items') AS item_rows,
       concat_ws(',', if(product_rows = 0, 'products', NULL), if(order_rows = 0, 'orders', NULL),
                 if(item_rows = 0, 'order_items', NULL)) AS missing_datasets,
       count(DISTINCT dataset) = 3 AS ready
FROM arrivals GROUP BY uploaded_at
"""

ORPHAN_ITEMS_BY_ORDER = """
SELECT id, order_id, product_id, sale_price, source_file, uploaded_at FROM order_items i
WHERE NOT EXISTS (FROM shop_orders o WHERE o.order_id = i.order_id)
"""

ORPHAN_ITEMS_BY_PRODUCT = """
SELECT id, order_id, product_id, sale_price, source_file, uploaded_at FROM order_items i
WHERE NOT EXISTS (FROM products p WHERE p.id = i.product_id)
"""

REFERENTIAL_INTEGRITY_REPORT = f"""
SELECT 'order_items' AS dataset, 'invalid_references' AS status, reference,
       count(*) AS invalid_count
FROM (SELECT 'orders' AS reference FROM ({ORPHAN_ITEMS_BY_ORDER})
      UNION ALL SELECT 'products' FROM ({ORPHAN_ITEMS_BY_PRODUCT}))
WHERE EXISTS (FROM shop_orders) AND EXISTS (FROM products)
GROUP BY reference
"""

ORPHAN_WAIT_TIMES = """
WITH waits AS (
    SELECT 'orders' AS reference, uploaded_at,
           (SELECT min(uploaded_at) FROM shop_orders o WHERE o.order_id = i.order_id) AS parent_at
    FROM order_items i
    UNION ALL
    SELECT 'products', uploaded_at,
           (SELECT min(uploaded_at) FROM products p WHERE p.id = i.product_id)
    FROM order_items i
)
SELECT reference,
       CASE WHEN parent_at IS NULL THEN 'never' WHEN parent_at <= uploaded_at THEN 'present'
            ELSE 'late' END AS state,
       CASE WHEN parent_at <= uploaded_at THEN 0
            ELSE ceil((epoch_us(parent_at) - epoch_us(uploaded_at)) / 86400e6)
       END::INT AS wait_days,
       count(*) AS item_rows
FROM waits GROUP BY ALL
"""

DUPLICATE_KEY_REPORT = "UNION ALL".join(f"""
SELECT '{dataset.name}' AS dataset, id, count(*) AS row_count,
       count(DISTINCT uploaded_at) AS batch_count, count(DISTINCT content) AS version_count,
       count(DISTINCT content) FILTER (is_latest) > 1 AS conflict_in_latest
FROM (SELECT {dataset.id_column} AS id, uploaded_at, row({", ".join(dataset.columns)}) AS content,
             uploaded_at = max(uploaded_at) OVER (PARTITION BY {dataset.id_column}) AS is_latest
      FROM {dataset.table})
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
""" for dataset in DATASETS)

COLUMN_PROFILE = "UNION ALL".join(f"""
SELECT '{dataset.name}' AS dataset, date_trunc('month', uploaded_at)::DATE AS upload_month,
       '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
       count(DISTINCT {column}) AS distinct_count
FROM {dataset.table} GROUP BY upload_month
""" for dataset in DATASETS for column in dataset.columns)

ORDER_ITEM_COUNT_CHECK = """
WITH declared AS (
    SELECT order_id, max(num_of_item) AS declared_items
    FROM (FROM shop_orders QUALIFY uploaded_at = max(uploaded_at) OVER (PARTITION BY order_id))
    WHERE order_id IS NOT NULL GROUP BY order_id
),
received AS (
    SELECT order_id, count(DISTINCT id) + count(*) - count(id) AS items
    FROM order_items GROUP BY order_id
)
SELECT order_id, declared_items, coalesce(items, 0) AS found_items,
       CASE WHEN items IS NULL THEN 'no_items' WHEN declared_items IS NULL THEN 'undeclared'
            WHEN items < declared_items THEN 'too_few'
            WHEN items > declared_items THEN 'too_many' END AS problem
FROM declared LEFT JOIN received USING (order_id) WHERE problem IS NOT NULL
"""

ORDER_TIMELINE_VIOLATIONS = """
SELECT dataset, id, source_file, uploaded_at,
       concat_ws(',',
           if(created_at IS NULL, 'created_at', NULL),
           if(shipped_at < created_at, 'shipped_at', NULL),
           if(delivered_at < created_at OR delivered_at < shipped_at, 'delivered_at', NULL),
           if(returned_at < created_at OR returned_at < shipped_at OR returned_at < delivered_at,
              'returned_at', NULL)) AS faulty_columns
FROM (SELECT 'orders' AS dataset, order_id AS id, * FROM shop_orders
      UNION ALL BY NAME SELECT 'order_items' AS dataset, * FROM order_items)
WHERE faulty_columns <> ''
"""

REVENUE_BRIDGE = """
WITH matched AS (
    SELECT uploaded_at, coalesce(sale_price, 0) AS price,
           (SELECT count(*) FROM shop_orders o WHERE o.order_id = i.order_id) AS m,
           (SELECT count(*) FROM products p WHERE p.id = i.product_id) AS n
    FROM order_items i
)
SELECT uploaded_at, sum(price)::DECIMAL(28,2) AS uploaded_revenue,
       sum(if(m = 0, price, 0))::DECIMAL(28,2) AS lost_no_order,
       sum(if(m > 0 AND n = 0, price, 0))::DECIMAL(28,2) AS lost_no_product,
       sum(price * greatest(m * n - 1, 0))::DECIMAL(28,2) AS added_by_repeats,
       sum(price * m * n)::DECIMAL(28,2) AS kpi_revenue
FROM matched GROUP BY uploaded_at
"""

KPI_BASIS_RECONCILIATION = f"""
WITH {JOINED_BY_ITEM_CTE},
booked AS (
    SELECT true AS by_order, * FROM joined UNION ALL SELECT false, * FROM joined_by_item
)
SELECT order_date AS kpi_date,
       coalesce(sum(sale_price) FILTER (by_order), 0)::DECIMAL(28,2) AS order_revenue,
       coalesce(sum(sale_price) FILTER (NOT by_order), 0)::DECIMAL(28,2) AS item_revenue,
       count(*) FILTER (by_order AND returned = 1) AS order_returns,
       count(*) FILTER (NOT by_order AND returned = 1) AS item_returns,
       count(DISTINCT user_id) FILTER (by_order) AS order_customers,
       count(DISTINCT user_id) FILTER (NOT by_order) AS item_customers,
       order_revenue <> item_revenue OR order_returns <> item_returns
           OR order_customers <> item_customers AS differs
FROM booked GROUP BY order_date
"""
