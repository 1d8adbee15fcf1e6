"""Updates to the catalog's lookup tables and derived columns that preserve existing ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit

from stockloom.functions.products import (
    category_group,
    color_family,
    is_neutral_color,
    main_material,
    size_number,
    size_region,
)
from stockloom.operators.joins import join_dimensions
from stockloom.operators.ordering import assign_next_ids
from stockloom.plans.catalog.snowflake import LOOKUPS
from stockloom.plans.model import load_products
from stockloom.plans.products.assortment import compute_brand_price_levels
from stockloom.sources.scratch import materialize
from stockloom.sources.tables import Tables

MEMBER_NAME_COLUMNS = {**LOOKUPS, "size": "size_label"}

# Columns derived from the member name, by lookup table.
DERIVED_COLUMNS = {
    "category": {"category_group": category_group},
    "color": {"color_family": color_family},
    "material": {"material_main": main_material},
    "size": {"size_region": size_region, "size_numeric": size_number},
}


def get_derived_columns(lookup: str) -> dict[str, Column]:
    return {
        name: rule(col(MEMBER_NAME_COLUMNS[lookup]))
        for name, rule in DERIVED_COLUMNS.get(lookup, {}).items()
    }


def grow_lookup(
    stored: DataFrame,
    lookup: str,
    sightings: DataFrame,
    also_used: DataFrame | None = None,
) -> DataFrame:
    """Append new members to a lookup table, with ids starting after the highest in ``stored`` or ``also_used``.

    ``sightings`` must have the member name followed by an ordering column that determines first occurrence.
    """
    name_column = MEMBER_NAME_COLUMNS[lookup]
    id_column = f"{lookup}_id"
    first_seen = (
        sightings.dropna()
        .groupBy(name_column)
        .agg(F.min(sightings.columns[1]).alias("first"))
    )
    used_ids = (
        stored
        if also_used is None
        else stored.select(id_column).union(also_used.select(id_column))
    )
    added = assign_next_ids(
        first_seen.join(stored, name_column, "left_anti"),
        ["first", name_column],
        id_column,
        used_ids,
    )
    return materialize(
        stored.union(added.withColumns(get_derived_columns(lookup)).to(stored.schema))
    )


def get_member_keys(members: DataFrame, lookup: str) -> DataFrame:
    """Return the lowest id for each distinct member name in a lookup table."""
    return members.groupBy(MEMBER_NAME_COLUMNS[lookup]).agg(
        F.min(f"{lookup}_id").alias(f"{lookup}_id")
    )


def build_product_attributes(tables: Tables) -> DataFrame:
    """Derive the ``fact_product_attributes`` rows from the stored products."""
    count_columns = ["num_sizes", "num_images"]
    columns = [
        "brand_id",
        "base_price",
        "price_bucket",
        "description_clean",
        "color_name",
        *count_columns,
    ]
    premium_lookup = {
        "brand_id": compute_brand_price_levels(tables).select(
            "brand_id", "is_premium_brand"
        )
    }
    return join_dimensions(
        load_products(tables, *columns), optional=premium_lookup, spread_by="product_id"
    ).select(
        "product_id",
        col("base_price").cast("double").alias("price"),
        "price_bucket",
        length("description_clean").cast("long").alias("desc_length_chars"),
        *count_columns,
        is_neutral_color(col("color_name")).alias("has_neutral_color"),
        coalesce("is_premium_brand", lit(False)).alias("is_premium_brand"),
    )
