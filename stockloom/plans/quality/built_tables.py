"""Key constraints for the tables built by a warehouse refresh."""

from pyspark.sql import DataFrame, SparkSession

from stockloom.operators.reshape import conform_to_schema
from stockloom.plans.catalog.jobs import catalog_images
from stockloom.plans.maintenance.refresh import run_stages
from stockloom.plans.quality.constraints import ForeignKey, NotNull, Unique, check_rules
from stockloom.schemas import SCHEMAS
from stockloom.sources.scratch import create_local_df
from stockloom.sources.tables import StagedTables, ParquetFolder
from stockloom.sources.warehouse import open_tables, open_warehouse

# Only a refresh creates these tables, so the presence of any one means the dataset has been built.
BUILT_TABLES = (
    "brand_master",
    "brand_alias",
    "dim_material",
    "dim_image",
    "fact_product_attributes",
)

BUILT_RULES = (
    Unique("brand_master", "brand_master_id"),
    Unique("brand_master", "brand_canonical"),
    Unique("brand_alias", "alias_id"),
    Unique("brand_alias", "alias_text"),
    Unique("dim_category", "category_name"),
    Unique("dim_color", "color_name"),
    Unique("dim_size", "size_label"),
    Unique("dim_material", "material_id"),
    Unique("dim_image", "image_id"),
    Unique("fact_product_attributes", "product_id"),
    Unique("bridge_product_size", "pair", ("product_id", "size_id")),
    NotNull("brand_master", "brand_canonical"),
    NotNull("brand_alias", "alias_text"),
    NotNull("dim_category", "category_name"),
    NotNull("dim_color", "color_name"),
    NotNull("dim_size", "size_label"),
    NotNull("dim_product", "brand_master_id"),
    ForeignKey("brand_alias", "brand_master_id", "brand_master"),
    ForeignKey("dim_product", "brand_master_id", "brand_master"),
    ForeignKey("dim_product", "material_id", "dim_material"),
    ForeignKey("dim_image", "product_id", "dim_product"),
    ForeignKey("fact_product_attributes", "product_id", "dim_product"),
    ForeignKey("bridge_product_size", "product_id", "dim_product"),
    ForeignKey("bridge_product_size", "size_id", "dim_size"),
)


def built_tables_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run read-only constraint checks on the stored brand master, alias, lookup, image, size and attribute tables.

    Missing tables are treated as empty and missing foreign key columns as null. A warehouse is always audited as is.
    For a plain source directory with no built tables, a trial refresh runs in scratch space and is audited instead.
    """
    stored_tables = open_tables(spark, data_dir)
    if isinstance(stored_tables, ParquetFolder) and not any(
        map(stored_tables.has, BUILT_TABLES)
    ):
        scratch_warehouse = open_warehouse(spark, None)
        run_stages(stored_tables, scratch_warehouse, ["catalog", "brands", "master"])
        catalog_images(spark, data_dir, scratch_warehouse.root)
        stored_tables = open_tables(spark, scratch_warehouse.root)

    tables = StagedTables(stored_tables)
    missing_tables = {rule.table for rule in BUILT_RULES} - set(stored_tables.names())
    tables.update(
        {name: create_local_df(spark, [], SCHEMAS[name]) for name in missing_tables}
    )
    product_keys = conform_to_schema(
        tables.read("dim_product"),
        "product_id bigint, material_id bigint, brand_master_id bigint",
    )
    tables.update({"dim_product": product_keys})
    return check_rules(tables, BUILT_RULES)
