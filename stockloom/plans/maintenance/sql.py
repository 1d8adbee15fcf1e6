"""Expected results of the maintenance dry runs, in DuckDB SQL."""

from stockloom.plans.dashboard.sql import INVENTORY_STAR, SALES_STAR
from stockloom.schemas import SOURCE_TABLES

WAREHOUSE_SETUP = """
SELECT 'dim_store' AS table_name, 'none' AS second_load, count(*) AS row_count,
    count(DISTINCT store_id) AS distinct_ids
FROM dim_store
UNION ALL SELECT 'dim_customer', 'refused', count(*), count(DISTINCT customer_id) FROM dim_customer
UNION ALL SELECT 'dim_product', 'none', count(*), count(DISTINCT product_id) FROM dim_product
UNION ALL SELECT 'fact_sales', 'replaced', count(*), count(DISTINCT transaction_id) FROM fact_sales
UNION ALL SELECT 'fact_inventory', 'appended', 2 * count(*), count(DISTINCT inventory_id) FROM fact_inventory
"""

BRAND_SCHEMA_MIGRATION = """
SELECT product_id, sku, brand_id, base_price::DOUBLE AS base_price, NULL::BIGINT AS brand_master_id
FROM dim_product
"""

_NAMED_OBJECTS = {
    **{name: name for name in SOURCE_TABLES},
    "dim_product": "(SELECT *, NULL::BIGINT AS brand_master_id FROM dim_product)",
    "sales_star": f"({SALES_STAR})",
    "inventory_star": f"({INVENTORY_STAR})",
}

WAREHOUSE_SQL_TABLES = "UNION ALL".join(f"""
SELECT '{name}' AS object_name, column_name, '{"table" if name in SOURCE_TABLES else "view"}' AS object_kind,
    figures[1] AS row_count, figures[1] - figures[2] AS null_count,
    if(ends_with(column_name, '_id'), figures[3], NULL) AS distinct_ids
FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM {relation})
UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
""" for name, relation in _NAMED_OBJECTS.items())
