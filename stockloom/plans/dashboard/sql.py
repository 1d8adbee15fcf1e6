"""DuckDB SQL equivalents of the dashboard reports."""

from stockloom.plans.model_sql import STAR_LINES, STOCK_ROWS

SALES_STAR = f"""
SELECT l.* EXCLUDE (brand_id), brand_name, gender, age, customer_region, loyalty_score
FROM {STAR_LINES} l LEFT JOIN dim_brand USING (brand_id) LEFT JOIN dim_customer USING (customer_id)
"""

INVENTORY_STAR = f"SELECT * EXCLUDE (store_id, product_id) FROM {STOCK_ROWS}"

FILTER_DOMAINS = f"""
WITH lines AS {STAR_LINES},
choices (filter_name, choice) AS (
    SELECT 'date', strftime(min(order_date), '%Y-%m-%d') FROM lines
    UNION ALL SELECT 'date', strftime(max(order_date), '%Y-%m-%d') FROM lines
    UNION ALL SELECT DISTINCT 'store', store_name FROM lines
    UNION ALL SELECT DISTINCT 'category', category_name FROM lines
)
SELECT filter_name, row_number() OVER (PARTITION BY filter_name ORDER BY choice)::INT AS list_order, choice
FROM choices WHERE choice IS NOT NULL
"""

SALES_KPIS = f"""
WITH totals AS (
    SELECT selection, coalesce(sum(total_amount), 0)::DOUBLE AS revenue,
        coalesce(sum(profit), 0)::DOUBLE AS profit,
        count(DISTINCT order_id) AS order_count, count(transaction_id) AS line_count
    FROM (VALUES ('all'), ('quarter'), ('narrow'), ('holiday')) names (selection)
    LEFT JOIN {STAR_LINES} ON CASE selection
        WHEN 'all' THEN true
        WHEN 'holiday' THEN order_date::DATE = DATE '2024-12-25'
        ELSE order_date::DATE BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
            AND (selection = 'quarter' OR store_name = 'Olvexa Web Shop' AND category_name = 'Dresses')
    END
    GROUP BY selection
)
SELECT *,
    if(revenue > 0, 100 * profit / revenue, 0) AS margin_pct,
    if(order_count > 0, revenue / order_count, 0) AS aov,
    if(order_count > 0, line_count / order_count, 0) AS basket_size,
    format('£{{:,.2f}}', revenue) AS revenue_text,
    format('{{:.1f}}%', margin_pct) AS margin_text
FROM totals
"""

CHANNEL_REVENUE = f"""
SELECT store_type, coalesce(sum(total_amount), 0)::DOUBLE AS revenue,
    revenue / nullif(sum(sum(total_amount)) OVER (), 0) AS revenue_share
FROM {STAR_LINES} WHERE store_type IS NOT NULL GROUP BY store_type
"""

ORDER_HEATMAP = f"""
WITH cells AS (
    SELECT isodow(order_date) AS weekday_no, hour(order_time) AS order_hour,
        count(DISTINCT order_id) AS order_count
    FROM {STAR_LINES} WHERE order_time IS NOT NULL GROUP BY ALL
)
SELECT weekday_no::INT AS weekday_no, order_hour::INT AS order_hour,
    dayname(DATE '2023-12-31' + weekday_no::INT) AS weekday_name, order_count
FROM (SELECT DISTINCT order_hour, unnest(range(1, 8)) AS weekday_no FROM cells)
LEFT JOIN cells USING (weekday_no, order_hour)
"""

PAYMENT_VOLUME = f"""
SELECT payment_method, count(DISTINCT order_id) AS order_count
FROM {STAR_LINES} WHERE payment_method IS NOT NULL GROUP BY payment_method
"""

PRODUCT_PROFITABILITY = f"""
WITH products AS (
    SELECT product_name, coalesce(sum(total_amount), 0)::DOUBLE AS revenue,
        coalesce(sum(total_cost), 0)::DOUBLE AS cost, coalesce(sum(profit), 0)::DOUBLE AS profit,
        coalesce(sum(quantity), 0)::BIGINT AS units
    FROM {STAR_LINES} WHERE product_name IS NOT NULL GROUP BY product_name
)
SELECT *, profit / nullif(revenue, 0) AS margin,
    CASE WHEN row_number() OVER best <= 10 THEN row_number() OVER best END::INT AS top_rank
FROM products WINDOW best AS (ORDER BY profit DESC, product_name)
"""

RECENCY_TIERS = f"""
WITH lines AS {STAR_LINES},
customers AS (
    SELECT customer_id,
        1 + date_sub('day', max(order_date), (SELECT max(order_date) FROM lines)) AS recency,
        count(DISTINCT order_id) AS frequency, coalesce(sum(total_amount), 0)::DOUBLE AS monetary
    FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT *,
    CASE WHEN recency <= round(quantile_cont(recency, 1 / 3) OVER (), 6) THEN 'High'
         WHEN recency <= round(quantile_cont(recency, 2 / 3) OVER (), 6) THEN 'Mid'
         ELSE 'Low' END AS recency_tier,
    CASE WHEN row_number() OVER best <= 10 THEN row_number() OVER best END::INT AS top_rank
FROM customers WINDOW best AS (ORDER BY monetary DESC, customer_id)
"""

BASKET_SIZES = f"""
SELECT lines_per_order, count(*) AS order_count
FROM (SELECT count(*) AS lines_per_order FROM {STAR_LINES} WHERE order_id IS NOT NULL GROUP BY order_id)
GROUP BY lines_per_order
"""

BULK_CATEGORIES = f"""
SELECT category_name, avg(quantity) AS avg_quantity,
    row_number() OVER (ORDER BY avg_quantity DESC, category_name)::INT AS top_rank
FROM {STAR_LINES} WHERE quantity IS NOT NULL GROUP BY category_name QUALIFY top_rank <= 10
"""

STORE_PERFORMANCE = f"""
SELECT store_name, coalesce(sum(total_amount), 0)::DOUBLE AS revenue, count(DISTINCT order_id) AS order_count,
    revenue / nullif(order_count, 0) AS aov
FROM {STAR_LINES} WHERE store_name IS NOT NULL GROUP BY store_name
"""

REVENUE_MOVING_AVERAGE = f"""
WITH traded AS (
    SELECT order_date::DATE AS order_day, coalesce(sum(total_amount), 0) AS amount,
        CASE WHEN count(*) OVER week = 7 THEN avg(amount) OVER week END AS avg_7_trading_days
    FROM {STAR_LINES} GROUP BY order_day WINDOW week AS (ORDER BY order_day ROWS 6 PRECEDING)
),
days AS (
    SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS order_day
    FROM traded
)
SELECT order_day, coalesce(amount, 0)::DOUBLE AS revenue,
    CASE WHEN count(*) OVER week = 7 THEN avg(coalesce(amount, 0)) OVER week END AS avg_7_days,
    avg_7_trading_days
FROM days LEFT JOIN traded USING (order_day) WINDOW week AS (ORDER BY order_day ROWS 6 PRECEDING)
"""

_SELECTED_STOCK = f"""(
    SELECT true AS all_stores, * REPLACE (NULL::VARCHAR AS store_name) FROM {STOCK_ROWS}
    UNION ALL SELECT false, * FROM {STOCK_ROWS} WHERE store_name IS NOT NULL
)"""

STOCK_TREND = f"""
SELECT all_stores, store_name, snapshot_date, coalesce(sum(stock_on_hand), 0)::BIGINT AS total_stock
FROM {_SELECTED_STOCK} GROUP BY ALL
"""

STOCK_STATUS = f"""
SELECT all_stores, store_name, snapshot_date AS latest_date,
    coalesce(sum(stock_on_hand), 0)::BIGINT AS total_stock,
    count(*) FILTER (stock_on_hand <= reorder_point) AS low_stock_rows
FROM (
    SELECT * FROM {_SELECTED_STOCK}
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY all_stores, store_name)
)
GROUP BY ALL
"""

LOW_STOCK_ALERTS = f"""
WITH stock AS {STOCK_ROWS}
SELECT inventory_id, store_name, product_name, stock_on_hand, reorder_point,
    row_number() OVER (ORDER BY stock_on_hand, inventory_id) AS list_order
FROM stock WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock) AND stock_on_hand <= reorder_point
"""

DASHBOARD_REFRESH = f"""
SELECT * FROM (
    SELECT 'sales_kpis' AS result_name, 1 AS page_no, count(*) AS row_count FROM ({SALES_KPIS})
    UNION ALL SELECT 'channel_revenue', 1, count(*) FROM ({CHANNEL_REVENUE})
    UNION ALL SELECT 'order_heatmap', 2, count(*) FROM ({ORDER_HEATMAP})
    UNION ALL SELECT 'payment_volume', 2, count(*) FROM ({PAYMENT_VOLUME})
    UNION ALL SELECT 'product_profitability', 3, count(*) FROM ({PRODUCT_PROFITABILITY})
    UNION ALL SELECT 'stock_trend', 4, count(*) FROM ({STOCK_TREND})
    UNION ALL SELECT 'stock_status', 4, count(*) FROM ({STOCK_STATUS})
    UNION ALL SELECT 'low_stock_alerts', 4, count(*) FROM ({LOW_STOCK_ALERTS})
    UNION ALL SELECT 'recency_tiers', 5, count(*) FROM ({RECENCY_TIERS})
    UNION ALL SELECT 'basket_sizes', 6, count(*) FROM ({BASKET_SIZES})
    UNION ALL SELECT 'bulk_categories', 6, count(*) FROM ({BULK_CATEGORIES})
    UNION ALL SELECT 'store_performance', 7, count(*) FROM ({STORE_PERFORMANCE})
    UNION ALL SELECT 'revenue_moving_average', 8, count(*) FROM ({REVENUE_MOVING_AVERAGE})
)
WHERE EXISTS {STAR_LINES}
"""

DASHBOARD_FILTER_SUMMARY = f"""
WITH lines AS (SELECT *, order_date::DATE AS day FROM {STAR_LINES}),
span AS (SELECT min(day) AS first_day, max(day) AS last_day FROM lines HAVING count(*) > 0),
months AS (
    SELECT unnest(generate_series(date_trunc('month', first_day), last_day, INTERVAL 1 MONTH))::DATE AS month FROM span
),
ranges AS (
    FROM span
    UNION SELECT month, last_day(month) FROM months
    UNION SELECT last_day - unnest([6, 29, 89, 364]), last_day FROM span
),
stores AS (SELECT store_name FROM lines UNION SELECT NULL),
categories AS (SELECT category_name FROM lines UNION SELECT NULL),
totals AS (
    SELECT [first_day, last_day] AS days, [store_name, category_name] AS members, sum(total_amount) AS amount,
        sum(profit) AS gain, count(DISTINCT order_id) AS orders, count(*) AS sold
    FROM ranges JOIN lines ON day BETWEEN first_day AND last_day
    GROUP BY first_day, last_day, CUBE (store_name, category_name)
    HAVING store_name IS NOT NULL OR grouping(store_name) = 1
)
SELECT first_day, last_day, store_name, category_name, coalesce(amount, 0)::DOUBLE AS revenue,
    coalesce(gain, 0)::DOUBLE AS profit, coalesce(orders, 0) AS order_count, coalesce(sold, 0) AS line_count,
    if(revenue > 0, 100 * profit / revenue, 0) AS margin_pct, if(order_count > 0, revenue / order_count, 0) AS aov,
    if(order_count > 0, line_count / order_count, 0) AS basket_size
FROM (FROM ranges, stores, categories)
LEFT JOIN totals ON days = [first_day, last_day] AND members IS NOT DISTINCT FROM [store_name, category_name]
"""
