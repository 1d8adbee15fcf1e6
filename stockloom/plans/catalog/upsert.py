"""Upserts of newly scraped data into the catalog, preserving ids that a full rebuild would reassign.

Tables are read from the warehouse if populated there, and from the data directory otherwise.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    sort_array,
    struct,
    when,
)

from stockloom.functions.products import size_labels
from stockloom.operators.joins import join_dimensions
from stockloom.operators.ordering import assign_next_ids
from stockloom.operators.reshape import cast_decimals_to_double, union_by_name
from stockloom.plans.catalog.attributes import (
    grow_lookup,
    get_member_keys,
    build_product_attributes,
)
from stockloom.plans.catalog.snowflake import (
    LOOKUPS,
    clean_rows,
    scraped_sku,
    build_size_bridge,
)
from stockloom.session import run_in_parallel
from stockloom.sources.scratch import materialize, step_scratch
from stockloom.sources.tables import StagedTables
from stockloom.sources.warehouse import open_tables, open_warehouse

# Columns that product_upsert updates on existing products.
UPSERTED_COLUMNS = ("product_name", "base_price")

ATTRIBUTE_TABLE = "fact_product_attributes"


def merge_products(
    existing: DataFrame, incoming: DataFrame, update_columns: Collection[str]
) -> DataFrame:
    """Upsert ``incoming`` into ``existing`` by SKU, updating ``update_columns`` on matches and inserting new products.

    Existing ids are preserved, and new ids start after the current maximum. ``outcome`` is ``inserted``,
    ``updated``, ``unchanged``, or ``retained`` if the SKU was not scraped, in which case ``id_raw`` is null.
    """
    common_columns = [
        name for name in existing.columns if name in incoming.columns and name != "sku"
    ]
    diff_columns = [name for name in common_columns if name in update_columns]
    was_scraped = col("id_raw").isNotNull()
    is_new = col("product_id").isNull()
    scraped = col("scraped")
    outcome = (
        when(is_new, "inserted")
        .when(~was_scraped, "retained")
        .when(
            struct(*[scraped[name].alias(name) for name in diff_columns])
            == struct(*diff_columns),
            "unchanged",
        )
        .otherwise("updated")
    )
    updates = {
        name: when(
            was_scraped if name in update_columns else is_new, scraped[name]
        ).otherwise(col(name))
        for name in common_columns
    }
    joined = existing.join(
        incoming.select("sku", "id_raw", struct(*common_columns).alias("scraped")),
        "sku",
        "full",
    )
    merged = materialize(
        joined.withColumn("outcome", outcome).withColumns(updates).drop("scraped")
    )
    inserted = assign_next_ids(merged.where(is_new), ["id_raw"], "product_id", merged)
    return (
        merged.where(~is_new)
        .unionByName(inserted)
        .select(*existing.columns, "id_raw", "outcome")
    )


def load_scrape(
    catalog: StagedTables, raw: DataFrame, brand: Column | None = None
) -> None:
    """Append new lookup members, upsert all scraped product columns, and replace the scraped products' sizes.

    ``brand`` is an optional expression that derives the brand from ``product_name`` instead of the description.
    """
    merged = _merge_scrape(catalog, raw, catalog.read("dim_product").columns, brand)
    _replace_sizes(catalog, raw, merged.select("id_raw", "product_id").dropna())


def product_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert scraped products by SKU, preserving the ids referenced by sales and stock.

    Only name and price are updated on existing products. New products are inserted in full, and new lookup
    members are appended.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    source = open_tables(spark, data_dir)
    catalog = StagedTables(warehouse, source)
    merged = _merge_scrape(catalog, source.read("raw_catalog"), UPSERTED_COLUMNS)
    warehouse.publish(catalog.changes)
    return cast_decimals_to_double(
        merged.select("sku", "product_id", *UPSERTED_COLUMNS, "outcome")
    )


def catalog_incremental_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally load scraped data into the catalog, preserving all ids, and return each product with its sizes.

    New lookup members are appended, scraped products get all their scraped values and sizes, and other products
    are unchanged. The material and attribute tables are refreshed if they exist. All tables are published together.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    source = open_tables(spark, data_dir)
    catalog = StagedTables(warehouse, source)
    raw = source.read("raw_catalog")
    with step_scratch(spark):
        load_scrape(catalog, raw)
        if catalog.has(ATTRIBUTE_TABLE):
            existing = catalog.read(ATTRIBUTE_TABLE)
            refreshed = build_product_attributes(catalog)
            retained = existing.drop(*refreshed.columns[1:])
            catalog.update(
                {
                    ATTRIBUTE_TABLE: refreshed.join(
                        retained, "product_id", "left"
                    ).select(*existing.columns)
                }
            )
        warehouse.publish(catalog.changes)

    size_lookup = {
        "size_id": warehouse.read("dim_size").select("size_id", "size_label")
    }
    product_sizes = join_dimensions(
        warehouse.read("bridge_product_size"),
        required=size_lookup,
        spread_by="product_id",
    )
    labels = product_sizes.groupBy("product_id").agg(
        sort_array(collect_set("size_label")).alias("size_labels")
    )
    dimensions = {
        f"{name}_id": warehouse.read(f"dim_{name}") for name in ("brand", "category")
    }
    products = join_dimensions(
        warehouse.read("dim_product"), optional=dimensions, spread_by="product_id"
    )
    return products.join(labels, "product_id", "left").select(
        *[
            "product_id",
            "sku",
            "url",
            "brand_id",
            "brand_name",
            "category_id",
            "category_name",
            "color_id",
        ],
        *[
            "num_sizes",
            "num_images",
            coalesce("size_labels", array()).alias("size_labels"),
        ],
    )


def _merge_scrape(
    catalog: StagedTables,
    raw: DataFrame,
    update_columns: Collection[str],
    brand: Column | None = None,
) -> DataFrame:
    """Extend the catalog's existing lookup tables, upsert the products, and return the ``merge_products`` result."""
    cleaned = materialize(
        clean_rows(raw).withColumns({} if brand is None else {"brand_name": brand})
    )
    existing_lookups = {
        name: column for name, column in LOOKUPS.items() if catalog.has(f"dim_{name}")
    }
    lookup_steps = {
        f"dim_{name}": partial(
            grow_lookup,
            catalog.read(f"dim_{name}"),
            name,
            cleaned.select(column, "id_raw"),
        )
        for name, column in existing_lookups.items()
    }
    catalog.update(run_in_parallel(catalog.spark, lookup_steps))

    deduped = cleaned.join(
        raw.groupBy(scraped_sku()).agg(F.min("id_raw").alias("id_raw")), "id_raw"
    )
    keys = {
        column: get_member_keys(catalog.read(f"dim_{name}"), name)
        for name, column in existing_lookups.items()
    }
    merged = merge_products(
        catalog.read("dim_product"),
        join_dimensions(deduped, optional=keys, spread_by="id_raw"),
        update_columns,
    )
    catalog.update({"dim_product": merged.drop("id_raw", "outcome")})
    return merged


def _replace_sizes(
    catalog: StagedTables, raw: DataFrame, product_ids: DataFrame
) -> None:
    """Replace the size bridge rows for ``product_ids``. New labels never reuse an id, even from orphaned bridge rows."""
    bridge = catalog.read("bridge_product_size")
    labels = raw.select(
        explode(size_labels(col("size_raw"))).alias("size_label"), "id_raw"
    )
    sizes = grow_lookup(catalog.read("dim_size"), "size", labels, also_used=bridge)
    incoming = build_size_bridge(raw, product_ids, get_member_keys(sizes, "size")).to(
        bridge.schema
    )
    retained = bridge.join(product_ids, "product_id", "left_anti")
    catalog.update(
        {"dim_size": sizes, "bridge_product_size": union_by_name([incoming, retained])}
    )
