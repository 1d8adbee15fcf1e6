"""DuckDB SQL equivalents of the data quality checks."""

TABLE_COUNTS = """
SELECT 'dim_product' AS table_name, 'ok' AS status, count(*) AS row_count FROM dim_product
UNION ALL SELECT 'dim_customer', 'ok', count(*) FROM dim_customer
UNION ALL SELECT 'dim_image', 'missing', NULL
UNION ALL SELECT 'dim_store', 'ok', count(*) FROM dim_store
UNION ALL SELECT 'fact_sales', 'ok', count(*) FROM fact_sales
UNION ALL SELECT 'fact_inventory', 'ok', count(*) FROM fact_inventory
"""

VOLUME_AUDIT = """
SELECT count(DISTINCT order_id) AS order_count, count(*) AS line_count,
    (SELECT count(*) FROM fact_inventory) AS inventory_rows,
    (SELECT count(DISTINCT product_id) FROM fact_inventory) AS stocked_products,
    (SELECT count(*) FROM fact_sales ANTI JOIN dim_product USING (product_id)) AS orphan_lines
FROM fact_sales
"""

CONSTRAINT_VIOLATIONS = """
WITH checks (table_name, column_name, rule_name, violations) AS (
    SELECT 'dim_product', 'product_id', 'unique', count(product_id) - count(DISTINCT product_id)
        FROM dim_product
    UNION ALL SELECT 'dim_product', 'sku', 'unique', count(sku) - count(DISTINCT sku) FROM dim_product
    UNION ALL SELECT 'dim_brand', 'brand_name', 'unique', count(brand_name) - count(DISTINCT brand_name)
        FROM dim_brand
    UNION ALL SELECT 'dim_customer', 'customer_id', 'unique', count(customer_id) - count(DISTINCT customer_id)
        FROM dim_customer
    UNION ALL SELECT 'fact_sales', 'transaction_id', 'unique',
        count(transaction_id) - count(DISTINCT transaction_id) FROM fact_sales
    UNION ALL SELECT 'fact_inventory', 'grain', 'unique',
        count(*) - count(DISTINCT (snapshot_date, store_id, product_id)) FROM fact_inventory
    UNION ALL SELECT 'dim_brand', 'brand_name', 'not_null', count(*) - count(brand_name) FROM dim_brand
    UNION ALL SELECT 'fact_sales', 'order_date', 'not_null', count(*) - count(order_date) FROM fact_sales
    UNION ALL SELECT 'dim_product', 'brand_id', 'not_null', count(*) - count(brand_id) FROM dim_product
    UNION ALL SELECT 'dim_product', 'category_id', 'not_null', count(*) - count(category_id) FROM dim_product
    UNION ALL SELECT 'dim_product', 'color_id', 'not_null', count(*) - count(color_id) FROM dim_product
    UNION ALL SELECT 'dim_product', 'brand_id', 'foreign_key', count(brand_id)
        FROM dim_product ANTI JOIN dim_brand USING (brand_id)
    UNION ALL SELECT 'dim_product', 'category_id', 'foreign_key', count(category_id)
        FROM dim_product ANTI JOIN dim_category USING (category_id)
    UNION ALL SELECT 'dim_product', 'color_id', 'foreign_key', count(color_id)
        FROM dim_product ANTI JOIN dim_color USING (color_id)
    UNION ALL SELECT 'fact_sales', 'store_id', 'foreign_key', count(store_id)
        FROM fact_sales ANTI JOIN dim_store USING (store_id)
    UNION ALL SELECT 'fact_sales', 'customer_id', 'foreign_key', count(customer_id)
        FROM fact_sales ANTI JOIN dim_customer USING (customer_id)
    UNION ALL SELECT 'fact_sales', 'product_id', 'foreign_key', count(product_id)
        FROM fact_sales ANTI JOIN dim_product USING (product_id)
    UNION ALL SELECT 'fact_inventory', 'store_id', 'foreign_key', count(store_id)
        FROM fact_inventory ANTI JOIN dim_store USING (store_id)
    UNION ALL SELECT 'fact_inventory', 'product_id', 'foreign_key', count(product_id)
        FROM fact_inventory ANTI JOIN dim_product USING (product_id)
    UNION ALL SELECT 'bridge_product_size', 'product_id', 'foreign_key', count(product_id)
        FROM bridge_product_size ANTI JOIN dim_product USING (product_id)
    UNION ALL SELECT 'bridge_product_size', 'size_id', 'foreign_key', count(size_id)
        FROM bridge_product_size ANTI JOIN dim_size USING (size_id)
)
SELECT *, violations = 0 AS passed FROM checks
"""

SALES_RECONCILIATION = """
WITH lines AS (SELECT DISTINCT * FROM fact_sales),
orders AS (
    SELECT order_id, count(DISTINCT (order_date::DATE, store_id, customer_id, payment_method)) > 1 AS is_divided
    FROM lines GROUP BY order_id
),
differences AS (
    SELECT order_date, unnest(['amount', 'cost', 'profit']) AS rule_name, unnest([
        total_amount - quantity * unit_price, total_cost - quantity * unit_cost, profit - (total_amount - total_cost)
    ]) AS difference
    FROM lines
),
checks AS (
    SELECT order_date, rule_name, difference <> 0 AS fails, coalesce(difference, 0) AS gap FROM differences
    UNION ALL SELECT order_date, 'order_header', is_divided, NULL FROM lines LEFT JOIN orders USING (order_id)
)
SELECT rule_name, strftime(order_date, '%Y-%m') AS year_month, count(fails) AS checked_lines,
    count(*) - count(fails) AS unchecked_lines, count(*) FILTER (fails) AS failed_lines,
    sum(gap)::DOUBLE AS net_difference, sum(abs(gap))::DOUBLE AS gross_difference
FROM checks GROUP BY 1, 2"""

# Per table, in load order: (first column, not-null columns, referenced dimensions, unique key).
_LOAD_SPECS = {
    "dim_brand": ("brand_id", "brand_name", "", "brand_name"),
    "dim_category": ("category_id", "", "", "category_name"),
    "dim_color": ("color_id", "", "", "color_name"),
    "dim_size": ("size_id", "", "", "size_label"),
    "dim_store": ("store_id", "", "", "store_id"),
    "dim_customer": ("customer_id", "", "", "customer_id"),
    "dim_product": (
        "product_id",
        "brand_id category_id color_id",
        "brand category color",
        "sku",
    ),
    "bridge_product_size": ("product_id", "", "product size", "product_id, size_id"),
    "fact_sales": (
        "transaction_id",
        "order_date",
        "store customer product",
        "transaction_id",
    ),
    "fact_inventory": (
        "inventory_id",
        "",
        "store product",
        "snapshot_date, store_id, product_id",
    ),
}


def _build_load_ctes(
    table: str, order_col: str, not_null_cols: str, dimensions: str, unique_key: str
) -> str:
    null_checks = [f"{column} IS NULL" for column in not_null_cols.split()]
    orphan_checks = [
        f"""t.{name}_id IS NOT NULL AND NOT EXISTS (
            FROM stored_dim_{name} d WHERE d.load_mode = m.load_mode AND d.{name}_id = t.{name}_id)"""
        for name in dimensions.split()
    ]
    return f"""
screened_{table} AS (
    SELECT *, CASE WHEN {" OR ".join(null_checks) or "false"} THEN 'null'
                   WHEN {" OR ".join(orphan_checks) or "false"} THEN 'orphan' END AS fault
    FROM modes m, {table} t
),
judged_{table} AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY load_mode, fault, {unique_key} ORDER BY {order_col}) AS place,
        coalesce(fault, if(place > 1, 'duplicate', NULL)) AS reason
    FROM screened_{table}
),
stored_{table} AS MATERIALIZED (
    FROM judged_{table}
    QUALIFY reason IS NULL AND (load_mode = 'quarantine' OR count(reason) OVER (PARTITION BY load_mode) = 0)
),
report_{table} AS (
    SELECT load_mode, '{table}' AS table_name, count(place) AS offered_rows,
        count(*) FILTER (reason = 'null') AS null_rows, count(*) FILTER (reason = 'orphan') AS orphan_rows,
        count(*) FILTER (reason = 'duplicate') AS duplicate_rows,
        (SELECT count(*) FROM stored_{table} s WHERE s.load_mode = m.load_mode) AS stored_rows,
        load_mode = 'quarantine' OR count(reason) = 0 AS published
    FROM modes m LEFT JOIN judged_{table} USING (load_mode) GROUP BY load_mode
)"""


VALIDATED_BATCH_LOAD = f"""
WITH modes(load_mode) AS (VALUES ('quarantine'), ('strict')),
{",".join(_build_load_ctes(table, *spec) for table, spec in _LOAD_SPECS.items())}
{" UNION ALL ".join(f"FROM report_{table}" for table in _LOAD_SPECS)}
"""
