"""The inventory reports in DuckDB SQL."""

from stockloom.plans.model_sql import ENRICHED_PRODUCTS, STOCK_ROWS

STOCK_VS_REORDER = """
SELECT (2 - grouping(store_id) - grouping(product_id))::INT AS drill_level, snapshot_date, store_id,
    product_id, sum(stock_on_hand)::BIGINT AS total_stock, sum(reorder_point)::BIGINT AS total_reorder,
    coalesce(total_stock < total_reorder, false) AS is_low
FROM fact_inventory GROUP BY snapshot_date, ROLLUP (store_id, product_id)
"""

LOW_STOCK_SHARE = f"""
SELECT store_id, category_name, count(*) AS sku_count, count(*) FILTER (is_low) AS low_sku_count,
    100 * low_sku_count / sku_count AS low_pct
FROM (
    SELECT store_id, product_id, sum(stock_on_hand) < sum(reorder_point) AS is_low
    FROM fact_inventory WHERE snapshot_date = (SELECT max(snapshot_date) FROM fact_inventory) GROUP BY ALL
)
LEFT JOIN {ENRICHED_PRODUCTS} USING (product_id) GROUP BY store_id, category_name
"""

DAYS_SINCE_RESTOCK = """
SELECT *, avg(days_since) OVER (PARTITION BY store_id) AS store_avg_days
FROM (
    SELECT store_id, product_id, max(last_restock_date)::DATE AS last_restock_day,
        ((SELECT max(snapshot_date) FROM fact_inventory) - last_restock_day)::INT AS days_since
    FROM fact_inventory GROUP BY store_id, product_id
)
"""

SALES_VELOCITY = """
SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS units,
    units / (SELECT max(order_date)::DATE - min(order_date)::DATE + 1 FROM fact_sales) AS velocity
FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id
"""

STOCKOUT_RISK = f"""
WITH stock AS {STOCK_ROWS},
low AS (
    SELECT product_id, sku, count(DISTINCT store_id) AS low_store_count FROM stock
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock) AND stock_on_hand <= reorder_point
    GROUP BY ALL
)
SELECT low.*, coalesce(units, 0) AS units, coalesce(velocity, 0) AS velocity,
    row_number() OVER (ORDER BY coalesce(velocity, 0) DESC, product_id)::INT AS top_rank
FROM low LEFT JOIN ({SALES_VELOCITY}) USING (product_id) QUALIFY top_rank <= 20
"""

CHANNEL_STOCKOUTS = """
WITH final AS (
    FROM fact_inventory QUALIFY inventory_id = max(inventory_id) OVER (PARTITION BY snapshot_date, store_id, product_id)
),
counts AS (
    SELECT *, stock_on_hand <= 0 AS is_out,
        lag(stock_on_hand) OVER (PARTITION BY store_id, product_id ORDER BY snapshot_date) > 0 AS was_stocked
    FROM final WHERE stock_on_hand IS NOT NULL
),
sellers AS (
    SELECT product_id, 5 * (rank() OVER (ORDER BY sum(quantity) DESC) - 1) < count(*) OVER () AS is_top
    FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id HAVING sum(quantity) > 0
)
SELECT snapshot_date, store_type, coalesce(is_top, false) AS is_best_seller, count(*) AS shelf_count,
    count(*) FILTER (is_out) AS out_count, out_count / shelf_count AS out_rate,
    count(*) FILTER (was_stocked) AS stocked_before, count(*) FILTER (was_stocked AND is_out) AS ran_out,
    ran_out / nullif(stocked_before, 0) AS run_out_rate
FROM counts LEFT JOIN dim_store USING (store_id) LEFT JOIN sellers USING (product_id) GROUP BY 1, 2, 3"""

STOCK_TRANSFER_PLAN = f"""
WITH shelves AS (
    SELECT product_id, store_id, stock_on_hand - reorder_point - 1 AS surplus FROM {STOCK_ROWS}
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM {STOCK_ROWS})
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY inventory_id DESC) = 1
),
turns AS (
    SELECT *,
        sum(abs(surplus)) OVER (PARTITION BY product_id, surplus > 0 ORDER BY abs(surplus) DESC, store_id) AS stop,
        stop - abs(surplus) AS start
    FROM shelves
)
SELECT product_id, giver.store_id AS from_store_id, receiver.store_id AS to_store_id,
    (least(giver.stop, receiver.stop) - greatest(giver.start, receiver.start))::BIGINT AS units
FROM turns AS giver JOIN turns AS receiver USING (product_id)
WHERE giver.surplus > 0 AND receiver.surplus < 0 AND units > 0
"""
