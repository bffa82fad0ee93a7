"""Reference KPI queries in DuckDB SQL, used by tests to validate the Spark results."""

JOINED_CTE = """
joined AS (
    SELECT i.id AS order_item_id, i.order_id, i.product_id, i.sale_price,
           i.user_id AS item_user_id, i.status AS item_status, i.created_at AS item_created_at,
           o.user_id, o.status AS order_status, o.created_at AS order_created_at,
           p.category, p.brand, p.department, o.returned_at,
           o.created_at::DATE AS order_date,
           (o.status IS NOT DISTINCT FROM 'returned')::INT AS returned,
           i.uploaded_at AS item_uploaded_at,
           greatest(i.uploaded_at, o.uploaded_at, p.uploaded_at) AS known_at
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    JOIN products p ON p.id = i.product_id
)"""

JOINED_BY_ITEM_CTE = f"""{JOINED_CTE},
joined_by_item AS (
    SELECT * REPLACE (item_created_at::DATE AS order_date, item_user_id AS user_id,
                      (item_status IS NOT DISTINCT FROM 'returned')::INT AS returned)
    FROM joined
)"""

REVENUE = "sum(sale_price)::DECIMAL(28,2)"
REVENUE_OR_ZERO = "coalesce(sum(sale_price), 0)::DECIMAL(28,2)"
MEAN_PRICE = "sum(sale_price)::DOUBLE / count(sale_price)"
RETURN_RATE = "sum(returned)::DOUBLE / count(*)"
ROUNDED_RETURN_RATE = "(((sum(returned) * 20000 + count(*)) // (2 * count(*)))::BIGINT * 0.0001)::DECIMAL(5,4)"

_CATEGORY_MEASURES = f"{REVENUE} AS daily_revenue, {MEAN_PRICE} AS avg_order_value"
_ORDER_MEASURES = f"""'daily_summary' AS summary, count(DISTINCT order_id) AS total_orders,
       {REVENUE} AS total_revenue, count(order_item_id) AS total_items_sold,
       {RETURN_RATE} AS return_rate, count(DISTINCT user_id) AS unique_customers"""
_LOADS_CTE = f"""{JOINED_CTE},
loads AS (
    SELECT * REPLACE (order_date::VARCHAR AS order_date),
           CASE WHEN item_uploaded_at < '2025-01-01' THEN 1 ELSE 2 END AS load_no
    FROM joined WHERE order_date IS NOT NULL
)"""

ITEMS_WITH_ORDERS = """
SELECT i.id AS order_item_id, i.order_id, i.product_id, i.sale_price,
       i.user_id AS item_user_id, i.status AS item_status, i.created_at AS item_created_at,
       o.user_id, o.status AS order_status, o.created_at AS order_created_at
FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
"""

ENRICHED_ITEMS = f"""
WITH {JOINED_CTE}
SELECT order_item_id, order_id, product_id, sale_price, item_user_id, item_status, item_created_at,
       user_id, order_status, order_created_at, category, brand
FROM joined
"""

CATEGORY_DAILY_KPIS = f"""
WITH {JOINED_CTE}
SELECT category, order_date, {_CATEGORY_MEASURES}, {RETURN_RATE} AS return_rate
FROM joined GROUP BY category, order_date
"""

ORDER_DAILY_KPIS = f"""
WITH {JOINED_CTE}
SELECT order_date, {_ORDER_MEASURES} FROM joined GROUP BY order_date
"""

CATEGORY_DAILY_KPIS_ITEM_BASIS = f"""
WITH {JOINED_BY_ITEM_CTE}
SELECT category, order_date, {_CATEGORY_MEASURES}, {RETURN_RATE} AS return_rate
FROM joined_by_item GROUP BY category, order_date
"""

ORDER_DAILY_KPIS_ITEM_BASIS = f"""
WITH {JOINED_BY_ITEM_CTE}
SELECT order_date, {_ORDER_MEASURES} FROM joined_by_item GROUP BY order_date
"""

HOURLY_REVENUE = f"""
WITH {JOINED_CTE}
SELECT date_trunc('hour', order_created_at) AS order_hour, {REVENUE} AS revenue
FROM joined GROUP BY order_hour
"""

ORDERS_PER_HOUR = f"""
WITH {JOINED_CTE}
SELECT date_trunc('hour', order_created_at) AS order_hour, count(DISTINCT order_id) AS total_orders
FROM joined GROUP BY order_hour
"""

TOP_BRANDS = f"""
WITH {JOINED_CTE}
SELECT brand,
       row_number() OVER (ORDER BY sum(sale_price) DESC NULLS LAST, brand)::INT AS brand_rank,
       {REVENUE} AS revenue, count(order_item_id) AS items_sold
FROM joined WHERE brand IS NOT NULL GROUP BY brand QUALIFY brand_rank <= 10
"""

CATEGORY_REVENUE = f"""
WITH {JOINED_CTE}
SELECT category, count(order_item_id) AS items_sold, {REVENUE} AS revenue
FROM joined GROUP BY category
"""

KPI_SERVING_ROWS = f"""
WITH {JOINED_CTE}
SELECT category, order_date::VARCHAR AS order_date, {REVENUE} AS daily_revenue,
       ((((abs(sum(sale_price)) * 20000)::HUGEINT + count(sale_price)) // (2 * count(sale_price)))
            ::DECIMAL(24,0) * 0.0001 * sign(sum(sale_price)))::DECIMAL(22,4) AS avg_order_value,
       {ROUNDED_RETURN_RATE} AS avg_return_rate,
       category IS NOT NULL AND order_date IS NOT NULL AS storable
FROM joined GROUP BY category, order_date
"""

CATEGORY_KPI_UPSERT = f"""
WITH {_LOADS_CTE}
SELECT category, order_date, {_CATEGORY_MEASURES}, {RETURN_RATE} AS avg_return_rate, load_no
FROM loads WHERE category IS NOT NULL GROUP BY category, order_date, load_no
QUALIFY load_no = max(load_no) OVER (PARTITION BY category, order_date)
"""

ORDER_KPI_UPSERT = f"""
WITH {_LOADS_CTE}
SELECT order_date, {_ORDER_MEASURES}, load_no
FROM loads GROUP BY order_date, load_no
QUALIFY load_no = max(load_no) OVER (PARTITION BY order_date)
"""

KPI_FILE_EXPORT = f"""
SELECT unnest(['parquet', 'csv', 'json']) AS file_format, * FROM ({CATEGORY_DAILY_KPIS})
"""
