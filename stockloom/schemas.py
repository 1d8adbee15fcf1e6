"""Declared schemas for all tables. Jobs may write additional columns.

Monetary values are ``decimal(18,2)`` in pounds. Timestamps are ``timestamp_ntz``, so results do not depend on the
session time zone.
"""

MONEY = "decimal(18,2)"

# Maps scraper field names, in record order, to staging columns.
SCRAPED_FIELDS = {
    "url": "url",
    "name": "product_name",
    "size": "size_raw",
    "category": "category_raw",
    "price": "price_raw",
    "color": "color_raw",
    "sku": "sku_raw",
    "description": "description_raw",
    "images": "images_raw",
}

SCHEMAS = {
    "catalog_feed": "feed_id bigint, feed_format string, payload string",
    "raw_catalog": """
        id_raw bigint, url string, product_name string, size_raw string, category_raw string,
        price_raw string, color_raw string, sku_raw string, description_raw string, images_raw string,
        ingestion_ts timestamp_ntz""",
    "dim_brand": "brand_id bigint, brand_name string",
    "dim_category": "category_id bigint, category_name string",
    "dim_color": "color_id bigint, color_name string",
    "dim_material": "material_id bigint, material_desc string, material_main string",
    "dim_size": "size_id bigint, size_label string",
    "dim_product": f"""
        product_id bigint, sku string, product_name string, url string, brand_id bigint, category_id bigint,
        color_id bigint, base_price {MONEY}, num_sizes bigint, num_images bigint, description_clean string""",
    "dim_image": "product_id bigint, image_order bigint, image_url string, image_id bigint",
    "bridge_product_size": "product_id bigint, size_id bigint",
    "fact_product_attributes": """
        product_id bigint, price double, price_bucket string, desc_length_chars bigint, num_sizes bigint,
        num_images bigint, has_neutral_color boolean""",
    "fact_product_features": "product_id bigint, price_zscore double, cluster_id int",
    "brand_master": """
        brand_master_id bigint, brand_canonical string, brand_parent string, is_sub_brand boolean,
        active_flag boolean""",
    "brand_alias": """
        alias_id bigint, brand_master_id bigint, alias_text string, alias_source string, confidence double""",
    "dim_store": "store_id bigint, store_name string, store_region string, store_type string",
    "dim_customer": """
        customer_id bigint, gender string, age bigint, customer_region string, join_date timestamp_ntz,
        loyalty_score bigint""",
    "fact_sales": f"""
        transaction_id bigint, order_id string, order_date timestamp_ntz, order_time timestamp_ntz,
        store_id bigint, customer_id bigint, product_id bigint, quantity bigint, unit_price {MONEY},
        total_amount {MONEY}, unit_cost {MONEY}, total_cost {MONEY}, profit {MONEY}, payment_method string""",
    "fact_inventory": """
        inventory_id bigint, snapshot_date date, store_id bigint, product_id bigint, stock_on_hand bigint,
        reorder_point bigint, last_restock_date timestamp_ntz""",
    "analysis_rfm_segments": """
        customer_id bigint, recency bigint, frequency bigint, monetary double, rfm_segment string,
        customer_segment string""",
}

# Maps each day-partitioned warehouse table to the column that determines its partition date.
DAY_COLUMNS = {
    "fact_sales": "order_date",
    "fact_inventory": "snapshot_date",
    "sales_quarantine": "order_date",
    "daily_revenue_orders": "order_day",
}

# Tables that are bucketed in a SQL warehouse, and their shared bucketing key.
BUCKETED_TABLES = (
    "dim_product",
    "dim_image",
    "bridge_product_size",
    "fact_product_attributes",
    "fact_product_features",
    "fact_sales",
    "fact_inventory",
)
BUCKET_COLUMN = "product_id"

# Tables ingested from upstream systems. All other tables are built by jobs.
SOURCE_TABLES = (
    "dim_brand",
    "dim_category",
    "dim_color",
    "dim_size",
    "dim_store",
    "dim_customer",
    "dim_product",
    "bridge_product_size",
    "fact_sales",
    "fact_inventory",
)

STAGING_TABLES = ("catalog_feed", "raw_catalog")
WAREHOUSE_TABLES = tuple(name for name in SCHEMAS if name not in STAGING_TABLES)
