"""Entity resolution of raw brand spellings into canonical brand master records.

Spellings with the same normalized name are treated as one brand. Similar names are then grouped by leader
clustering in alphabetical order, so transitive matches between typos cannot merge two different brands.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from stockloom.functions.brands import normal_form
from stockloom.functions.text import uppercase_count
from stockloom.operators.joins import join_dimensions, update_from
from stockloom.operators.leaders import assign_leaders
from stockloom.operators.ordering import with_row_number
from stockloom.operators.reshape import conform_to_schema
from stockloom.operators.similarity import find_similar_pairs
from stockloom.schemas import SCHEMAS
from stockloom.sources.loads import WritableTables
from stockloom.sources.scratch import materialize
from stockloom.sources.tables import Tables
from stockloom.sources.warehouse import open_tables, open_warehouse

logger = logging.getLogger(__name__)

# Two normalized names match only if they satisfy both the similarity and length difference thresholds.
MIN_MATCH_SCORE = 90
MAX_MATCH_LENGTH_DIFF = 3

_MASTER_COLUMNS = ("brand_master_id", "brand_canonical")


@dataclass(frozen=True)
class ResolvedBrands:
    """``masters`` has ``brand_master_id`` and ``brand_canonical``; ``spellings`` adds both to raw brands."""

    masters: DataFrame
    spellings: DataFrame

    def aliases(self) -> DataFrame:
        spellings = self.spellings.select(
            col("brand_name").alias("alias_text"), *self.masters.columns
        )
        return spellings.distinct().withColumns(
            {"alias_source": lit("dim_brand"), "confidence": lit(1.0)}
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return ``brand_master`` and ``brand_alias``, conformed to their schemas for publishing."""
        defaults = {
            "brand_parent": lit(None),
            "is_sub_brand": lit(False),
            "active_flag": lit(True),
        }
        brand_tables = {
            "brand_master": self.masters.withColumns(defaults),
            "brand_alias": with_row_number(
                self.aliases(), ["brand_master_id", "alias_text"], "alias_id"
            ),
        }
        return {
            name: conform_to_schema(df, SCHEMAS[name])
            for name, df in brand_tables.items()
        }

    def link(self, products: DataFrame) -> DataFrame:
        """Set each product's ``brand_master_id``, using null if its brand has no master."""
        brand_mapping = self.spellings.select("brand_id", "brand_master_id")
        return update_from(products, brand_mapping, "brand_id", spread_by="product_id")


def resolve_brands(brands: DataFrame) -> ResolvedBrands:
    """Cluster raw brands into masters, skipping names with no letter or digit to match on.

    The canonical name is the spelling with the most uppercase letters. Ties go to the last in code point order.
    """
    spellings = brands.select("brand_id", "brand_name").withColumn(
        "form", normal_form(col("brand_name"))
    )
    pairs = find_similar_pairs(
        spellings, "form", MIN_MATCH_SCORE, MAX_MATCH_LENGTH_DIFF
    )
    assignments = assign_leaders(
        pairs.withColumnsRenamed({"text_a": "earlier", "text_b": "later"})
    )

    candidate = struct(
        uppercase_count(col("brand_name")).alias("capitals"), "brand_name"
    )
    forms = (
        spellings.where(col("form") != "")
        .groupBy("form")
        .agg(F.max(candidate).alias("best"))
    )
    clustered = forms.join(assignments.toDF("form", "leader"), "form", "left")
    clustered = materialize(clustered.withColumn("leader", coalesce("leader", "form")))

    clusters = clustered.groupBy("leader").agg(
        F.max("best")["brand_name"].alias("brand_canonical")
    )
    masters = with_row_number(clusters, ["leader"], "brand_master_id")
    master_by_form = join_dimensions(
        clustered, required={"leader": masters}, spread_by="form"
    )
    resolved = join_dimensions(
        spellings, required={"form": master_by_form}, spread_by="brand_id"
    )
    return ResolvedBrands(
        masters.select(*_MASTER_COLUMNS),
        resolved.select("brand_id", "brand_name", *_MASTER_COLUMNS),
    )


def get_current_brands(tables: Tables) -> ResolvedBrands:
    """Load the stored masters via their aliases, or resolve the brands again if the masters are missing or stale."""
    return (
        load_stored_brands(tables)
        if _masters_are_current(tables)
        else resolve_brands(tables.read("dim_brand"))
    )


def _masters_are_current(tables: Tables) -> bool:
    """Return whether every matchable brand has an alias and no alias sourced from ``dim_brand`` is orphaned."""
    if not (tables.is_loaded("brand_master") and tables.has("brand_alias")):
        return False
    names = (
        tables.read("dim_brand")
        .where(normal_form(col("brand_name")) != "")
        .select("brand_name")
    )
    joined = names.join(
        tables.read("brand_alias"), col("brand_name") == col("alias_text"), "full"
    )
    is_orphaned = col("brand_name").isNull() & (col("alias_source") == "dim_brand")
    return joined.where(col("alias_text").isNull() | is_orphaned).isEmpty()


def load_stored_brands(tables: Tables) -> ResolvedBrands:
    brands = tables.read("dim_brand").select("brand_id", "brand_name")
    masters = tables.read("brand_master").select(*_MASTER_COLUMNS)
    aliases = tables.read("brand_alias").select(
        col("alias_text").alias("brand_name"), "brand_master_id"
    )
    matched = join_dimensions(
        brands, required={"brand_name": aliases}, spread_by="brand_id"
    )
    resolved = join_dimensions(
        matched, required={"brand_master_id": masters}, spread_by="brand_id"
    )
    return ResolvedBrands(
        masters, resolved.select("brand_id", "brand_name", *_MASTER_COLUMNS)
    )


def store_brand_master(source: Tables, warehouse: WritableTables) -> ResolvedBrands:
    """Overwrite the masters, aliases and product links together. Skip the write if there are no brands."""
    brands = source.read("dim_brand")
    resolved = resolve_brands(brands)
    if brands.isEmpty():
        logger.warning("There are no brands, so the brand master was left as it is.")
        return resolved
    warehouse.publish(
        {**resolved.tables(), "dim_product": resolved.link(source.read("dim_product"))}
    )
    return resolved


def brand_master_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store canonical brands, their aliases and the linked products, and return each spelling's master."""
    return store_brand_master(
        open_tables(spark, data_dir), open_warehouse(spark, warehouse_dir)
    ).aliases()
