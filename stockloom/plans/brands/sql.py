"""DuckDB SQL for the brand results that do not require fuzzy matching."""

from stockloom.plans.model_sql import WHITE_SPACE

_BRAND_FROM_TITLE = rf"""
CASE WHEN product_name <> '' THEN coalesce(nullif(regexp_extract(
    trim(regexp_replace(product_name, '[{WHITE_SPACE}]+', ' ', 'g'), ' '),
    '^(\p{{Lu}}[^ ]*( \p{{Lu}}[^ ]*)*|[^ ]*)'
), ''), 'Unknown') END
"""

_SPELLINGS = f"""(
    SELECT brand_id, brand_name,
        regexp_replace(lower(brand_name), '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g') AS stripped,
        regexp_replace(stripped, '[^a-z0-9{WHITE_SPACE}]', '', 'g') AS plain,
        regexp_replace(plain, '[{WHITE_SPACE}]+', ' ', 'g') AS normal_form
    FROM dim_brand
)"""

BRAND_REBUILD = f"""
WITH named AS (SELECT product_id, {_BRAND_FROM_TITLE} AS brand_name FROM dim_product),
brands AS (
    SELECT brand_name, row_number() OVER (ORDER BY min(product_id)) AS brand_id
    FROM named WHERE brand_name IS NOT NULL GROUP BY brand_name
)
SELECT product_id, brand_id, brand_name FROM named LEFT JOIN brands USING (brand_name)
"""

BRAND_PREVIEW = f"""
SELECT *, {_BRAND_FROM_TITLE} AS brand_name
FROM (
    SELECT product_id AS row_id, 'dim_product' AS source_table, product_name FROM dim_product
    UNION ALL SELECT id_raw, 'raw_catalog', product_name FROM raw_catalog
    WHERE NOT EXISTS (SELECT 1 FROM dim_product)
)
ORDER BY row_id LIMIT 20
"""

BRAND_EXPORT_CSV = "SELECT brand_id, brand_name FROM dim_brand"

BRAND_NAME_COLLISIONS = f"""
SELECT normal_form, count(*) AS brand_count, list(brand_name ORDER BY brand_name) AS spellings,
    row_number() OVER (ORDER BY brand_count DESC, normal_form) AS list_order
FROM {_SPELLINGS} GROUP BY normal_form HAVING brand_count > 1
"""

BRAND_DEDUP_SUMMARY = f"""
SELECT count(DISTINCT brand_name) AS raw_names, count(DISTINCT normal_form) AS normal_forms,
    raw_names - normal_forms AS mergeable_names, count(DISTINCT normal_form) FILTER (is_shared) AS shared_forms
FROM (SELECT *, count(DISTINCT brand_name) OVER (PARTITION BY normal_form) > 1 AS is_shared FROM {_SPELLINGS})
"""

BRAND_COLLIDING_SPELLINGS = f"""
SELECT normal_form, count(*) OVER (PARTITION BY normal_form) AS brand_count, brand_id, brand_name
FROM {_SPELLINGS} QUALIFY brand_count > 1
"""
