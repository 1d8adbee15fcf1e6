"""DuckDB SQL implementations of the sales reports."""

from stockloom.plans.model_sql import ENRICHED_SALES, ENRICHED_PRODUCTS
from stockloom.plans.products.sql import PREMIUM_BRANDS

CALENDAR_DIMENSION = """
WITH facts AS (
    SELECT order_date::DATE AS calendar_date, 'sale' AS kind FROM fact_sales
    UNION ALL SELECT snapshot_date, 'stock' FROM fact_inventory
),
days AS (
    SELECT unnest(generate_series(
        make_date(year(min(calendar_date)), 1, 1), make_date(year(max(calendar_date)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS calendar_date
    FROM facts
)
SELECT calendar_date, year(calendar_date)::INT AS year_no, quarter(calendar_date)::INT AS quarter_no,
    'Qtr ' || quarter_no AS quarter_name, month(calendar_date)::INT AS month_no,
    monthname(calendar_date) AS month_name, strftime(calendar_date, '%Y-%m') AS year_month,
    day(calendar_date)::INT AS day_no, count(*) FILTER (kind = 'sale') AS sales_rows,
    count(*) FILTER (kind = 'stock') AS stock_rows
FROM days LEFT JOIN facts USING (calendar_date) GROUP BY calendar_date
"""

REVENUE_TREND = """
SELECT grain, date_trunc(grain, order_date)::DATE AS period_start, sum(total_amount)::DOUBLE AS revenue,
    sum(profit)::DOUBLE AS profit
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM fact_sales) GROUP BY ALL
"""

REVENUE_MOM = """
WITH sold AS (
    SELECT date_trunc('month', order_date) AS first_day, sum(total_amount) AS amount FROM fact_sales GROUP BY ALL
),
months AS (
    SELECT unnest(generate_series(min(first_day), max(first_day) + INTERVAL 1 MONTH, INTERVAL 1 MONTH))
        AS first_day
    FROM sold
)
SELECT strftime(first_day, '%Y-%m') AS year_month, amount::DOUBLE AS revenue,
    (coalesce(amount, 0) - lag(amount) OVER (ORDER BY first_day))::DOUBLE AS revenue_change
FROM months LEFT JOIN sold USING (first_day)
"""

MONTHLY_BY_YEAR = """
WITH cells AS (
    SELECT month(order_date)::INT AS month_no, year(order_date)::INT AS year_no,
        coalesce(sum(total_amount), 0)::DOUBLE AS revenue
    FROM fact_sales GROUP BY ALL
)
SELECT month_no, year_no, revenue
FROM (SELECT DISTINCT year_no, unnest((SELECT list(DISTINCT month_no) FROM cells)) AS month_no FROM cells)
LEFT JOIN cells USING (month_no, year_no)
"""

CATEGORY_MONTH_REVENUE = f"""
WITH cells AS (
    SELECT category_name, month(order_date)::INT AS month_no, sum(total_amount)::DOUBLE AS amount
    FROM {ENRICHED_SALES} WHERE category_name IS NOT NULL GROUP BY ALL
)
SELECT category_name, month_no, coalesce(amount, 0) AS revenue
FROM (
    SELECT DISTINCT category_name, unnest((SELECT list(DISTINCT month_no) FROM cells)) AS month_no FROM cells
)
LEFT JOIN cells USING (category_name, month_no)
"""

CATEGORY_DAILY_TRENDS = f"""
SELECT category_name, order_date::DATE AS order_day, coalesce(sum(total_amount), 0)::DOUBLE AS revenue
FROM {ENRICHED_SALES} WHERE category_name IS NOT NULL GROUP BY ALL
"""

CATEGORY_PROFIT = f"""
SELECT *, row_number() OVER (ORDER BY profit DESC, category_name)::INT AS list_order
FROM (
    SELECT category_name, coalesce(sum(profit), 0)::DOUBLE AS profit
    FROM {ENRICHED_SALES} WHERE category_name IS NOT NULL GROUP BY category_name
)
"""

CATEGORY_GROUP_PROFILE = f"""
SELECT category_group, count(DISTINCT order_id) AS order_count, sum(profit)::DOUBLE AS profit,
    avg(unit_price) AS avg_unit_price
FROM {ENRICHED_SALES} GROUP BY category_group
"""

MARGIN_MATRIX = f"""
SELECT grouping(category_group) = 1 AS all_groups, grouping(year_month) = 1 AS all_months, category_group,
    year_month, sum(total_amount)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit,
    sum(profit)::DOUBLE / nullif(revenue, 0) AS margin
FROM (SELECT *, strftime(order_date, '%Y-%m') AS year_month FROM {ENRICHED_SALES})
GROUP BY CUBE (category_group, year_month)
"""

REVENUE_DECOMPOSITION = f"""
SELECT (4 - bit_count(grouping(store_type, customer_region, category_group, brand_name)))::INT AS tree_level,
    store_type, customer_region, category_group, brand_name, sum(total_amount)::DOUBLE AS revenue
FROM {ENRICHED_SALES} LEFT JOIN dim_store USING (store_id) LEFT JOIN dim_customer USING (customer_id)
GROUP BY ROLLUP (store_type, customer_region, category_group, brand_name)
"""

TOP_BRAND_REVENUE = f"""
SELECT brand_name, sum(total_amount)::DOUBLE AS revenue,
    rank() OVER (ORDER BY revenue DESC)::INT AS revenue_rank
FROM {ENRICHED_SALES} WHERE total_amount IS NOT NULL GROUP BY brand_name QUALIFY revenue_rank <= 12
"""

CATEGORY_BRAND_REVENUE = f"""
SELECT category_group, short_brand, sum(total_amount)::DOUBLE AS revenue
FROM {ENRICHED_SALES} l JOIN ({TOP_BRAND_REVENUE}) b ON l.brand_name IS NOT DISTINCT FROM b.brand_name
WHERE revenue_rank <= 5 GROUP BY ALL
"""

BRAND_RANK_BY_MONTH = f"""
SELECT strftime(order_date, '%Y-%m') AS year_month, short_brand, sum(total_amount)::DOUBLE AS revenue,
    rank() OVER (PARTITION BY year_month ORDER BY revenue DESC) AS revenue_rank
FROM {ENRICHED_SALES} WHERE total_amount IS NOT NULL GROUP BY year_month, short_brand
"""

ORDERS_BY_PRICE_BIN = """
SELECT floor(unit_price * 0.1)::BIGINT * 10 AS price_bin, count(DISTINCT order_id) AS order_count
FROM fact_sales GROUP BY price_bin
"""

SLICED_MEASURES = f"""
WITH stores AS (SELECT store_id FROM dim_store WHERE store_type = 'Physical'),
products AS (
    SELECT product_id FROM {ENRICHED_PRODUCTS}
    WHERE price_bucket IN ('Low', 'Mid') AND (brand_name = 'OLVEXA STUDIO' OR brand_name IS NULL)
),
sold AS (
    SELECT strftime(order_date, '%Y-%m') AS year_month, sum(total_amount)::DOUBLE AS revenue,
        sum(profit)::DOUBLE AS profit, sum(quantity)::BIGINT AS units, count(*) AS lines,
        count(DISTINCT order_id) AS baskets, avg(unit_price) AS avg_unit_price
    FROM fact_sales JOIN stores USING (store_id) JOIN products USING (product_id)
    JOIN dim_customer USING (customer_id)
    WHERE year(order_date) = 2025 AND customer_region = 'Harrowmere' GROUP BY year_month
),
held AS (
    SELECT strftime(snapshot_date, '%Y-%m') AS year_month, sum(stock_on_hand)::BIGINT AS stock_on_hand
    FROM fact_inventory JOIN stores USING (store_id) JOIN products USING (product_id)
    WHERE year(snapshot_date) = 2025 GROUP BY year_month
)
SELECT year_month, revenue, profit, units, coalesce(lines, 0) AS line_count,
    coalesce(baskets, 0) AS order_count, profit / nullif(revenue, 0) AS margin,
    revenue / nullif(baskets, 0) AS aov, avg_unit_price, stock_on_hand
FROM sold FULL JOIN held USING (year_month)
"""

SALES_MEASURES = """
SELECT store_type, strftime(order_date, '%Y-%m') AS year_month, sum(total_amount)::DOUBLE AS revenue,
    sum(total_cost)::DOUBLE AS cost, sum(profit)::DOUBLE AS profit, sum(quantity)::BIGINT AS units,
    count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
    sum(profit)::DOUBLE / nullif(revenue, 0) AS margin, revenue / nullif(order_count, 0) AS aov,
    if(order_count = 0, 0, units / order_count) AS items_per_basket
FROM fact_sales LEFT JOIN dim_store USING (store_id) GROUP BY store_type, year_month
"""

EXECUTIVE_CARD = """
SELECT sum(total_amount)::DOUBLE AS revenue, sum(total_cost)::DOUBLE AS cost, sum(profit)::DOUBLE AS profit,
    sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count, sum(profit)::DOUBLE / nullif(revenue, 0) AS margin,
    revenue / nullif(order_count, 0) AS aov, if(order_count = 0, 0, units / order_count) AS items_per_basket,
    (SELECT sum(stock_on_hand)::BIGINT FROM fact_inventory) AS stock_on_hand,
    'Last refresh: ' || strftime(max(order_date), '%d %b %Y') AS last_refresh
FROM fact_sales
"""

REPORT_MODEL_REFRESH = f"""
SELECT transaction_id, order_date::DATE AS order_day, strftime(order_date, '%Y-%m') AS year_month,
    floor(unit_price * 0.1)::BIGINT * 10 AS price_bin, price_bucket, category_group, short_brand,
    total_amount::DOUBLE AS total_amount
FROM {ENRICHED_SALES}
"""

LINE_ECONOMICS = """
SELECT transaction_id, price::DOUBLE AS new_unit_price, cost::DOUBLE AS new_unit_cost,
    (price * quantity)::DOUBLE AS new_amount, (cost * quantity)::DOUBLE AS new_cost,
    (price * quantity - cost * quantity)::DOUBLE AS new_profit
FROM fact_sales JOIN (
    SELECT product_id, round(base_price * 0.90, 2) AS price, round(base_price * 0.50, 2) AS cost
    FROM dim_product WHERE base_price IS NOT NULL
) USING (product_id)
"""

PRICE_MARGIN_PROFILE = f"""
SELECT product_id, price_bucket, sum(total_amount)::DOUBLE AS revenue,
    sum(unit_price)::DOUBLE AS unit_price_sum, avg(unit_price) AS avg_unit_price,
    sum(profit)::DOUBLE / nullif(revenue, 0) AS margin
FROM fact_sales JOIN {ENRICHED_PRODUCTS} USING (product_id) GROUP BY product_id, price_bucket
HAVING revenue IS NOT NULL QUALIFY rank() OVER (ORDER BY revenue DESC) <= 200
"""

PROFIT_LINES = f"""
SELECT (profit * 100 > median((profit * 100)::BIGINT) OVER ())::INT AS hit, price_bucket, category_group,
    coalesce(regexp_matches(lower(color_name), 'black|white|grey|beige'), false) AS neutral,
    coalesce(is_premium_brand, false) AS premium
FROM fact_sales JOIN {ENRICHED_PRODUCTS} USING (product_id) LEFT JOIN ({PREMIUM_BRANDS}) USING (brand_id)
WHERE profit IS NOT NULL
"""

PROFIT_INFLUENCERS = f"""
WITH lines AS ({PROFIT_LINES}),
cases AS (
    SELECT hit,
        unnest(['price_bucket', 'category_group', 'has_neutral_color', 'is_premium_brand']) AS attribute_name,
        unnest([price_bucket, category_group, neutral::VARCHAR, premium::VARCHAR]) AS attribute_value
    FROM lines
)
SELECT attribute_name, attribute_value, count(*) AS line_count, sum(hit)::BIGINT AS hit_count,
    avg(hit) AS hit_rate, hit_rate / nullif((SELECT avg(hit) FROM lines), 0) AS lift
FROM cases GROUP BY attribute_name, attribute_value
"""

PRICE_RESPONSE = """
SELECT count(*) AS line_count,
    CASE WHEN count(DISTINCT unit_price) > 1 THEN regr_slope(quantity, unit_price) END AS slope,
    CASE WHEN count(DISTINCT unit_price) > 1 THEN regr_intercept(quantity, unit_price) END AS intercept,
    CASE WHEN count(DISTINCT unit_price) > 1 AND count(DISTINCT quantity) > 1
         THEN pow(corr(quantity, unit_price), 2) END AS r_squared
FROM fact_sales WHERE unit_price IS NOT NULL AND quantity IS NOT NULL
"""

FEATURE_CORRELATION = """
WITH features (place, feature) AS (
    VALUES (1, 'unit_price'), (2, 'quantity'), (3, 'num_images'), (4, 'num_sizes'), (5, 'desc_length_chars')
),
lines AS (
    SELECT [unit_price::DOUBLE, quantity, num_images, num_sizes, length(description_clean)] AS x
    FROM fact_sales LEFT JOIN dim_product USING (product_id)
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(x) AS pair_count,
    CASE WHEN count(DISTINCT x[a.place]) > 1 AND count(DISTINCT x[b.place]) > 1
         THEN corr(x[a.place], x[b.place]) END AS correlation
FROM features a JOIN features b ON a.place < b.place
LEFT JOIN lines ON x[a.place] IS NOT NULL AND x[b.place] IS NOT NULL
GROUP BY feature_a, feature_b
"""

BASKET_PAIRS = """
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holders, count(DISTINCT order_id) OVER () AS baskets
    FROM (
        SELECT DISTINCT order_id, product_id FROM fact_sales
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    )
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_count,
    pair_count / a.baskets AS support, pair_count / a.holders AS confidence_a_to_b,
    pair_count / b.holders AS confidence_b_to_a, confidence_a_to_b / (b.holders / a.baskets) AS lift
FROM entries a JOIN entries b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, a.baskets, a.holders, b.holders HAVING pair_count >= 3
"""

ORDER_VALUE_BINS = """
SELECT measure_name, (floor(amount / 10) * 10)::BIGINT AS bin_low, count(*) AS line_count,
    count(DISTINCT order_id) AS order_count
FROM fact_sales UNPIVOT INCLUDE NULLS (amount FOR measure_name IN (total_amount, unit_price)) GROUP BY 1, 2"""

LAST_NAMED_BRAND_REVENUE = f"""
SELECT brand_name, revenue::DOUBLE AS revenue, (rank() OVER (ORDER BY revenue DESC))::INTEGER AS revenue_rank
FROM (
    SELECT brand_name, sum(total_amount) AS revenue FROM {ENRICHED_SALES}
    WHERE brand_name IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1 ORDER BY 1 DESC LIMIT 12
)"""

DISCOUNT_DEPTH = f"""
SELECT category_name, strftime(order_date, '%Y-%m') AS year_month, sum(quantity)::BIGINT AS units_sold,
    sum(quantity * base_price::DECIMAL(28, 2))::DOUBLE AS list_value,
    sum(quantity * (base_price::DECIMAL(28, 2) - unit_price))::DOUBLE AS markdown,
    markdown / list_value AS discount_depth,
    coalesce(sum(quantity) FILTER (unit_price < base_price), 0) / units_sold AS discounted_unit_share
FROM {ENRICHED_SALES} WHERE quantity > 0 AND unit_price IS NOT NULL AND base_price > 0 GROUP BY 1, 2
"""

RETURN_RATES = f"""
SELECT category_name, brand_name, store_type,
    coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
    coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
    coalesce(sum(total_amount) FILTER (quantity > 0), 0)::DOUBLE AS gross_revenue,
    coalesce(-sum(total_amount) FILTER (quantity < 0), 0)::DOUBLE AS refunds,
    units_returned / nullif(units_sold, 0) AS return_rate, refunds / nullif(gross_revenue, 0) AS refund_share
FROM {ENRICHED_SALES} LEFT JOIN dim_store USING (store_id) WHERE quantity <> 0 GROUP BY 1, 2, 3
"""

_FREQUENT_ITEMSETS = """
WITH RECURSIVE entries AS (
    SELECT DISTINCT order_id, product_id FROM fact_sales WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
held(order_id, items) AS (
    SELECT order_id, [product_id] FROM entries QUALIFY count(*) OVER (PARTITION BY product_id) >= 3
    UNION ALL
    SELECT order_id, list_append(items, product_id) FROM held JOIN entries USING (order_id) WHERE product_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, product_id) >= 3
),
sets AS (SELECT items, count(*) AS baskets, baskets / (SELECT count(DISTINCT order_id) FROM entries) AS support
         FROM held GROUP BY items)"""

PRODUCT_BUNDLES = f"""{_FREQUENT_ITEMSETS},
members AS (SELECT *, unnest(items) AS member FROM sets),
parts AS (SELECT [item FOR item IN items IF item <> member] AS items, baskets FROM members)
SELECT array_to_string(items, ',') AS product_ids, len(items)::INT AS bundle_size, baskets AS basket_count, support
FROM sets ANTI JOIN parts USING (items, baskets)
WHERE len(items) > 1
"""

BASKET_RULES = f"""{_FREQUENT_ITEMSETS},
rules AS (SELECT *, unnest(items) AS consequent FROM sets WHERE len(items) > 1)
SELECT array_to_string(others.items, ',') AS antecedent, consequent, len(others.items)::INT AS antecedent_size,
    rules.baskets AS basket_count, rules.support, rules.baskets / others.baskets AS confidence,
    confidence / single.support AS lift
FROM rules
JOIN sets AS others ON others.items = [item FOR item IN rules.items IF item <> consequent]
JOIN sets AS single ON single.items = [consequent]
"""

_TREE_ATTRIBUTES = "['store_type', 'customer_region', 'category_group', 'brand_name']"
_TREE_LEVEL = """
level_{level} AS MATERIALIZED (
    SELECT members, lines, revenue, path, node, list_position(bests, list_max(bests)) AS chosen
    FROM (
        SELECT *, [if(i IN path, NULL, best) FOR best, i IN [{bests}]] AS bests
        FROM (
            SELECT *, [{sums}] AS sums
            FROM (SELECT members, lines, revenue, path, [if(i IN path, m, NULL) FOR m, i IN members] AS node
                  FROM {cells})
        )
    )
)"""
_TREE_LEVELS = ",".join(
    _TREE_LEVEL.format(
        level=level,
        cells=(
            f"(SELECT * REPLACE (list_append(path, chosen) AS path) FROM level_{level - 1})"
            if level
            else "cells"
        ),
        sums=", ".join(
            f"sum(revenue) OVER (PARTITION BY path, node, members[{i}])"
            for i in range(1, 5)
        ),
        bests=", ".join(
            f"max(sums[{i}]) OVER (PARTITION BY path, node)" for i in range(1, 5)
        ),
    )
    for level in range(5)
)

REVENUE_SPLIT_TREE = f"""
WITH cells AS (
    SELECT [store_type, customer_region, category_group, brand_name] AS members, count(*) AS lines,
        coalesce(sum(total_amount), 0) AS revenue, []::INT[] AS path
    FROM {ENRICHED_SALES} LEFT JOIN dim_store USING (store_id) LEFT JOIN dim_customer USING (customer_id) GROUP BY members
),{_TREE_LEVELS}
SELECT coalesce(array_to_string([{_TREE_ATTRIBUTES}[i] FOR i IN path], '>'), '') AS split_path,
    node[1] AS store_type, node[2] AS customer_region, node[3] AS category_group, node[4] AS brand_name,
    len(path)::INT AS tree_level, if(len(path) < 4, {_TREE_ATTRIBUTES}[chosen], NULL) AS next_split,
    sum(lines)::BIGINT AS line_count, sum(revenue)::DOUBLE AS revenue
FROM ({" UNION ALL ".join(f"FROM level_{level}" for level in range(5))}) GROUP BY path, node, chosen
"""
