"""Reference SQL (DuckDB dialect) for the reports, used to verify the Spark jobs in tests."""

from ordermill.history.sql import latest_records_sql
from ordermill.kpis.sql import JOINED_CTE, RETURN_RATE, REVENUE, REVENUE_OR_ZERO

_PERIOD_KPIS = f"""{REVENUE} AS revenue, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT user_id) AS unique_customers, {RETURN_RATE} AS return_rate"""

_BASKETS = """
baskets AS (
    SELECT DISTINCT order_id, product_id FROM order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
orders_in_all AS (SELECT count(DISTINCT order_id) FROM baskets)"""


def _percentile_sql(column: str, percentile: int) -> str:
    return f"list({column} ORDER BY {column})[(count(*) * {percentile} + 99) // 100]"


KPI_ROLLUP = f"""
WITH {JOINED_CTE},
periods AS (
    SELECT *, date_trunc(grain, order_date)::DATE AS period_start
    FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM joined)
    WHERE order_date IS NOT NULL
)
SELECT grain, period_start,
       CASE grouping(department, category) WHEN 0 THEN 'category' WHEN 1 THEN 'department'
            ELSE 'total' END AS level,
       department, category, {_PERIOD_KPIS}
FROM periods GROUP BY grain, period_start, ROLLUP (department, category)
"""

ROLLING_ORDER_KPIS = f"""
WITH {JOINED_CTE},
windows AS (SELECT DISTINCT order_date AS last_day, unnest([7, 28]) AS window_days FROM joined)
SELECT last_day AS order_date, window_days, {_PERIOD_KPIS}
FROM windows JOIN joined j ON j.order_date > last_day - window_days AND j.order_date <= last_day
GROUP BY last_day, window_days
"""

DAILY_NET_REVENUE = f"""
WITH {JOINED_CTE},
bookings AS (
    SELECT category, order_date AS booking_date, sale_price AS sale, NULL AS refund FROM joined
    UNION ALL
    SELECT category, coalesce(returned_at::DATE, order_date), NULL, sale_price
    FROM joined WHERE returned = 1
)
SELECT category, booking_date, coalesce(sum(sale), 0)::DECIMAL(28,2) AS gross_revenue,
       coalesce(sum(refund), 0)::DECIMAL(28,2) AS refunds,
       (gross_revenue - refunds)::DECIMAL(28,2) AS net_revenue
FROM bookings GROUP BY category, booking_date
"""

DAILY_REVENUE_ANOMALIES = f"""
WITH {JOINED_CTE},
days AS (
    SELECT category, order_date, {REVENUE_OR_ZERO} AS daily_revenue FROM joined
    WHERE category IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, (SELECT median(h.daily_revenue::DECIMAL(30,3)) FROM days h
               WHERE h.category = d.category AND d.order_date - h.order_date IN range(7, 57, 7)
               HAVING count(*) >= 4) AS middle
    FROM days d
)
SELECT * EXCLUDE (middle), middle::DOUBLE AS baseline,
       CASE WHEN middle IS NULL OR middle <= 0 THEN 'unknown'
            WHEN daily_revenue * 2 <= middle THEN 'low'
            WHEN daily_revenue >= middle * 2 THEN 'high' ELSE 'normal' END AS verdict
FROM compared
"""

TOP_BRANDS_PER_CATEGORY = f"""
WITH {JOINED_CTE},
brands AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, category, brand,
           {REVENUE_OR_ZERO} AS revenue
    FROM joined WHERE category IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
),
shares AS (SELECT *, sum(revenue) OVER (PARTITION BY order_month, category) AS whole FROM brands)
SELECT order_month, category,
       row_number() OVER (PARTITION BY order_month, category ORDER BY revenue DESC, brand)::INT
           AS brand_rank,
       brand, revenue, revenue::DOUBLE / nullif(whole, 0)::DOUBLE AS revenue_share
FROM shares WHERE brand IS NOT NULL QUALIFY brand_rank <= 10
"""

PRODUCT_REVENUE_PARETO = f"""
WITH {JOINED_CTE},
sold AS (SELECT product_id, {REVENUE_OR_ZERO} AS revenue FROM joined GROUP BY product_id)
SELECT product_id, row_number() OVER ranked AS product_rank, revenue,
       (sum(revenue) OVER ranked)::DECIMAL(28,2) AS cumulative_revenue,
       cumulative_revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS cumulative_share
FROM sold WINDOW ranked AS (ORDER BY revenue DESC, product_id)
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_BASKETS},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS held FROM baskets)
SELECT a.product_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT
           AS partner_rank,
       b.product_id AS partner_id, count(*) AS pair_orders, count(*) / a.held AS confidence,
       count(*) / a.held * (FROM orders_in_all) / b.held AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, a.held, b.product_id, b.held HAVING count(*) >= 2
QUALIFY partner_rank <= 5
"""

_ITEMSET_CTES = ",".join(f"""
sets_of_{size} AS (
    SELECT order_id, list_append(ids, product_id) AS ids
    FROM sets_of_{size - 1} smaller JOIN baskets USING (order_id) WHERE product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY smaller.ids, product_id)
            >= greatest(5, (FROM orders_in_all) / 5000)
)""" for size in range(2, 6))

FREQUENT_PRODUCT_SETS = f"""
WITH {_BASKETS},
sets_of_1 AS (SELECT order_id, [product_id] AS ids FROM baskets),{_ITEMSET_CTES}
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size,
       count(*) AS order_count, count(*) / (FROM orders_in_all) AS support
FROM (FROM sets_of_2 UNION ALL FROM sets_of_3 UNION ALL FROM sets_of_4 UNION ALL FROM sets_of_5)
GROUP BY ids
"""

ORDER_VALUE_DISTRIBUTION = f"""
WITH {JOINED_CTE},
order_values AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, {REVENUE} AS amount FROM joined
    WHERE sale_price IS NOT NULL AND order_date IS NOT NULL GROUP BY order_month, order_id
)
SELECT order_month, count(*) AS total_orders, sum(amount)::DOUBLE / count(*) AS mean_value,
       {_percentile_sql("amount", 50)} AS p50_value, {_percentile_sql("amount", 90)} AS p90_value,
       {_percentile_sql("amount", 99)} AS p99_value
FROM order_values GROUP BY order_month
"""

FULFILMENT_TIMES = f"""
WITH stages AS (
    SELECT date_trunc('week', max(created_at))::DATE AS order_week,
           unnest(['ship', 'deliver', 'return']) AS stage,
           epoch_us(unnest([max(shipped_at), max(delivered_at), max(returned_at)]))
           - epoch_us(unnest([max(created_at), max(shipped_at), max(delivered_at)])) AS micros
    FROM {latest_records_sql("shop_orders", "order_id")} WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT order_week, stage, count(*) AS order_count, sum(taken)::DOUBLE / count(*) AS mean_seconds,
       {_percentile_sql("taken", 50)} AS p50_seconds, {_percentile_sql("taken", 95)} AS p95_seconds
FROM (SELECT *, micros // 1000000 AS taken FROM stages)
WHERE order_week IS NOT NULL AND micros >= 0 GROUP BY order_week, stage
"""

CUSTOMER_COHORT_RETENTION = """
WITH activity AS (
    SELECT user_id, created_at,
           date_trunc('month', min(created_at) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM shop_orders WHERE user_id IS NOT NULL AND created_at IS NOT NULL
),
counted AS (
    SELECT cohort_month, date_diff('month', cohort_month, created_at)::INT AS months_since,
           count(DISTINCT user_id) AS active_customers
    FROM activity GROUP BY ALL
)
SELECT *,
       first(active_customers) OVER (PARTITION BY cohort_month ORDER BY months_since)
           AS cohort_size,
       active_customers / cohort_size AS retention
FROM counted
"""

LINKED_CUSTOMER_ACCOUNTS = """
WITH RECURSIVE
links AS (
    SELECT DISTINCT unnest([i.user_id, o.user_id]) AS user_id,
                    unnest([o.user_id, i.user_id]) AS other
    FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id AND o.user_id <> i.user_id
),
reached(user_id, origin) AS (
    SELECT user_id, user_id FROM links
    UNION SELECT other, origin FROM reached JOIN links USING (user_id) WHERE origin < other
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, direct_links
FROM (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id)
JOIN (SELECT user_id, count(*) AS direct_links FROM links GROUP BY user_id) USING (user_id)
"""
