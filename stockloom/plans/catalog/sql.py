"""DuckDB SQL for the catalog results that do not require parsing Python literals."""

from stockloom.plans.model_sql import WHITE_SPACE

DEDUPLICATED_ROWS = """(
    SELECT *, coalesce(sku_raw, id_raw::VARCHAR) AS sku, regexp_replace(price_raw, '[^0-9.]', '', 'g') AS digits
    FROM raw_catalog QUALIFY row_number() OVER (PARTITION BY sku ORDER BY id_raw) = 1
)"""

_SIZE_LABEL = f"""
regexp_replace(unnest(string_split(size_raw, ',')), '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')
"""

CATALOG_SIZES = f"""
SELECT size_label, row_number() OVER (ORDER BY size_label) AS size_id,
    CASE WHEN size_label LIKE '%UK%' THEN 'UK' WHEN size_label LIKE '%US%' THEN 'US'
         WHEN size_label LIKE '%EU%' THEN 'EU' ELSE 'Other' END AS size_region,
    try_cast(regexp_extract(size_label, '[0-9]+') AS DOUBLE) AS size_numeric
FROM (SELECT DISTINCT {_SIZE_LABEL} AS size_label FROM raw_catalog)
"""

CATALOG_SIZE_BRIDGE = f"""
WITH products AS (SELECT row_number() OVER (ORDER BY id_raw) AS product_id, size_raw FROM {DEDUPLICATED_ROWS})
SELECT product_id, size_label, size_id
FROM (SELECT DISTINCT product_id, {_SIZE_LABEL} AS size_label FROM products)
JOIN ({CATALOG_SIZES}) USING (size_label)
"""

PRODUCT_UPSERT = f"""
WITH incoming AS (
    SELECT sku, id_raw, product_name AS title, try_cast(digits AS DECIMAL(18, 2)) AS price FROM {DEDUPLICATED_ROWS}
)
SELECT sku,
    coalesce(
        product_id,
        coalesce(max(product_id) OVER (), 0) + row_number() OVER (PARTITION BY product_id ORDER BY id_raw)
    ) AS product_id,
    if(id_raw IS NULL, product_name, title) AS product_name,
    if(id_raw IS NULL, base_price, price)::DOUBLE AS base_price,
    CASE WHEN p.product_id IS NULL THEN 'inserted' WHEN id_raw IS NULL THEN 'retained'
         WHEN title IS NOT DISTINCT FROM p.product_name AND price IS NOT DISTINCT FROM p.base_price
         THEN 'unchanged' ELSE 'updated' END AS outcome
FROM dim_product p FULL JOIN incoming USING (sku)
"""
