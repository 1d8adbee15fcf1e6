"""Shared joins and business rules as DuckDB SQL subqueries, used by each subject area's ``sql`` module."""

STAR_LINES = """(
    SELECT s.*, store_name, store_region, store_type, product_name, sku, base_price, brand_id, category_name
    FROM fact_sales s
    JOIN dim_store USING (store_id)
    JOIN dim_product USING (product_id)
    JOIN dim_category USING (category_id)
)"""

STOCK_ROWS = """(
    SELECT i.*, product_name, sku, store_name, store_type
    FROM fact_inventory i JOIN dim_store USING (store_id) JOIN dim_product USING (product_id)
)"""

# Decimal quantiles keep the input scale, so cast prices to a larger scale to avoid losing precision when interpolating.
ENRICHED_PRODUCTS = """(
    SELECT p.*, category_name, brand_name, color_name,
        CASE
            WHEN base_price <= (SELECT quantile_cont(base_price::DECIMAL(28, 6), 0.33) FROM dim_product) THEN 'Low'
            WHEN base_price <= (SELECT quantile_cont(base_price::DECIMAL(28, 6), 0.66) FROM dim_product) THEN 'Mid'
            WHEN base_price IS NOT NULL THEN 'High'
        END AS price_bucket,
        CASE
            WHEN regexp_matches(lower(category_name), 'coat|jacket|trench|puffer') THEN 'Outerwear'
            WHEN regexp_matches(lower(category_name), 'hoodie|sweat|jumper|knit') THEN 'Sweats & Knitwear'
            WHEN regexp_matches(lower(category_name), 'shirt|tee|top') THEN 'Tops'
            WHEN regexp_matches(lower(category_name), 'jean|denim|trouser|pant') THEN 'Bottoms'
            WHEN regexp_matches(lower(category_name), 'dress|skirt') THEN 'Dresses & Skirts'
            WHEN regexp_matches(lower(category_name), 'shoe|trainer|boot|sneaker') THEN 'Footwear'
            WHEN category_name IS NOT NULL THEN 'Other'
        END AS category_group,
        CASE WHEN contains(brand_name, ',') THEN substr(brand_name, strpos(brand_name, ',') + 1, 200)
             ELSE brand_name END AS brand_subject,
        regexp_replace(split_part(trim(brand_subject, ' '), ' ', 1), '[.,’]', '', 'g') AS brand_word,
        CASE WHEN brand_name IS NOT NULL THEN coalesce(nullif(brand_word, ''), 'Unknown') END AS short_brand
    FROM dim_product p
    LEFT JOIN dim_category USING (category_id)
    LEFT JOIN dim_brand USING (brand_id)
    LEFT JOIN dim_color USING (color_id)
)"""

ENRICHED_SALES = (
    f"(SELECT * FROM fact_sales LEFT JOIN {ENRICHED_PRODUCTS} USING (product_id))"
)

# Unicode whitespace characters, for use inside a regex character class.
WHITE_SPACE = r"\t-\r\x{85}\p{Z}"
