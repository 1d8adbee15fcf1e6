"""Spark SQL definitions of the warehouse views. A view is available when all its ``{table}`` dependencies exist."""

from string import Formatter

VIEWS = {
    # To avoid skew on large brands and guest sales, brands are joined to products rather than to sales lines,
    # and null customer keys are salted with the transaction ID (the IS NOT NULL check prevents false matches).
    "sales_star": """
        SELECT s.transaction_id, s.order_id, s.order_date, s.order_time, s.store_id, s.customer_id, s.product_id,
            s.quantity, double(s.unit_price) AS unit_price, double(s.total_amount) AS total_amount,
            double(s.unit_cost) AS unit_cost, double(s.total_cost) AS total_cost, double(s.profit) AS profit,
            s.payment_method, t.store_name, t.store_region, t.store_type, p.product_name, p.sku,
            double(p.base_price) AS base_price, g.category_name, b.brand_name,
            c.gender, c.age, c.customer_region, c.loyalty_score
        FROM {fact_sales} s
        JOIN (
            {dim_product} p
            JOIN {dim_category} g ON g.category_id = p.category_id
            LEFT JOIN {dim_brand} b ON b.brand_id = p.brand_id
        ) ON p.product_id = s.product_id
        LEFT JOIN {dim_customer} c
            ON c.customer_id = coalesce(s.customer_id, s.transaction_id) AND s.customer_id IS NOT NULL
        JOIN {dim_store} t ON t.store_id = s.store_id""",
    "inventory_star": """
        SELECT i.inventory_id, i.snapshot_date, i.stock_on_hand, i.reorder_point, i.last_restock_date,
            p.product_name, p.sku, t.store_name, t.store_type
        FROM {fact_inventory} i
        JOIN {dim_product} p ON p.product_id = i.product_id
        JOIN {dim_store} t ON t.store_id = i.store_id""",
    "stock_levels": """
        SELECT latest.inventory_id, latest.snapshot_date, store_id, product_id,
            latest.stock_on_hand, latest.reorder_point, latest.is_low
        FROM (
            SELECT store_id, product_id,
                max(struct(snapshot_date, inventory_id, stock_on_hand, reorder_point, is_low)) AS latest
            FROM {stock_level_changes} GROUP BY store_id, product_id
        )""",
    # Deduplicate the change log: identical rows come from a batch that was replayed after a restart.
    "scraped_products": """
        SELECT sku, earliest.*, times_seen
        FROM (
            SELECT sku, min(struct(id_raw, product_name, base_price)) AS earliest, sum(times_seen) AS times_seen
            FROM (SELECT DISTINCT * FROM {scraped_product_changes}) GROUP BY sku
        )""",
}


def get_view_dependencies(view: str) -> set[str]:
    return {name for _, name, _, _ in Formatter().parse(VIEWS[view]) if name}
