"""Reports on canonical brands and brand families (a parent brand and the sub-brands prefixed with its name)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    col,
    explode,
    lit,
    min_by,
    sequence,
    split,
    when,
)

from stockloom.functions.brands import normal_form
from stockloom.functions.measures import measures
from stockloom.operators.joins import join_dimensions
from stockloom.operators.reshape import cast_decimals_to_double
from stockloom.plans.brands.master import ResolvedBrands, get_current_brands
from stockloom.plans.model import aggregate_sales_by_product
from stockloom.sources.scratch import materialize
from stockloom.sources.tables import Tables
from stockloom.sources.warehouse import open_tables

# The retailer's own brand, and the sub-brand that must never be merged into it.
HOUSE_BRAND = "OLVEXA"
HOUSE_SUB_BRAND = "OLVEXA STUDIO"


def with_parent_brands(masters: DataFrame) -> DataFrame:
    """Add ``brand_parent``: the shortest master name that is a whole-word prefix of the brand, or the brand itself.

    Joining on each name's few prefixes avoids pairwise comparison.
    """
    normalized = masters.select(
        "brand_master_id",
        "brand_canonical",
        normal_form(col("brand_canonical")).alias("form"),
    )
    prefix_lengths = sequence(lit(1), array_size(split("form", " ")))
    prefixes = normalized.withColumn("words", explode(prefix_lengths)).withColumn(
        "form", call_function("substring_index", col("form"), lit(" "), col("words"))
    )
    parents = normalized.select("form", col("brand_canonical").alias("brand_parent"))
    return (
        join_dimensions(
            prefixes, required={"form": parents}, spread_by="brand_master_id"
        )
        .groupBy("brand_master_id", "brand_canonical")
        .agg(min_by("brand_parent", "words").alias("brand_parent"))
        .withColumn("is_sub_brand", col("brand_parent") != col("brand_canonical"))
    )


def brand_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each canonical brand's parent, matched by whole-word prefix, with a flag for sub-brands."""
    return with_parent_brands(get_current_brands(open_tables(spark, data_dir)).masters)


def brand_family_revenue(
    spark: SparkSession, data_dir: str, family: str = HOUSE_BRAND
) -> DataFrame:
    """Return revenue per canonical brand, with a rollup showing the family total for each brand in ``family``."""
    tables = open_tables(spark, data_dir)
    resolved = get_current_brands(tables)
    revenues = _aggregate_master_revenue(tables, resolved).select(
        "brand_master_id", col("revenue").alias("own_revenue")
    )
    brands = with_parent_brands(resolved.masters).join(
        revenues, "brand_master_id", "left"
    )
    brands = materialize(
        brands.select("brand_canonical", "brand_parent", "own_revenue")
    )

    in_family = col("brand_parent") == family
    family_revenue = brands.where(in_family).agg(F.sum("own_revenue")).scalar()
    rollup = when(in_family, family_revenue).otherwise(col("own_revenue"))
    return cast_decimals_to_double(brands.withColumn("rollup_revenue", rollup))


def canonical_brand_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by category and canonical brand for a treemap. Sales missing either are grouped under null."""
    tables = open_tables(spark, data_dir)
    return cast_decimals_to_double(
        _aggregate_master_revenue(
            tables, get_current_brands(tables), "category_name"
        ).drop("brand_master_id")
    )


def _aggregate_master_revenue(
    tables: Tables, resolved: ResolvedBrands, *by: str
) -> DataFrame:
    """Sum revenue per master and the product columns in ``by``, pre-aggregating by product and then raw brand."""
    raw_brand_sales = (
        aggregate_sales_by_product(tables, ["total_amount"], ["brand_id", *by])
        .groupBy("brand_id", *by)
        .agg(F.sum("total_amount").alias("total_amount"))
    )
    sales_with_master = join_dimensions(
        raw_brand_sales, optional={"brand_id": resolved.spellings}
    )
    return sales_with_master.groupBy(*by, *resolved.masters.columns).agg(
        *measures("revenue")
    )
