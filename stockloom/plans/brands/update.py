"""Incremental matching of new spellings to brand masters, preserving existing ids, names and aliases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from stockloom.functions.brands import brand_from_title, normal_form
from stockloom.operators.joins import join_dimensions
from stockloom.operators.ordering import assign_next_ids
from stockloom.operators.similarity import find_similar_pairs
from stockloom.plans.brands.master import (
    MAX_MATCH_LENGTH_DIFF,
    MIN_MATCH_SCORE,
    resolve_brands,
    load_stored_brands,
)
from stockloom.sources.scratch import materialize, step_scratch
from stockloom.sources.tables import StagedTables
from stockloom.sources.warehouse import open_tables, open_warehouse


def cover_brands(tables: StagedTables, brands: DataFrame) -> None:
    """Ensure every matchable raw brand has an alias, building or extending the masters as needed."""
    if not tables.is_loaded("brand_master"):
        tables.update(
            {
                name: materialize(df)
                for name, df in resolve_brands(brands).tables().items()
            }
        )
        return
    unmatched = brands.join(
        tables.read("brand_alias"), col("brand_name") == col("alias_text"), "left_anti"
    )
    if not unmatched.where(normal_form(col("brand_name")) != "").isEmpty():
        append_brand_aliases(tables, unmatched, "dim_brand")


def append_brand_aliases(
    tables: StagedTables, spellings: DataFrame, alias_source: str
) -> DataFrame:
    """Append the ``brand_name`` values that have no alias yet, and return each as ``alias_text`` with its ``outcome``.

    Match on an existing alias's normalized name first (``same_form``), then fuzzy match on canonical names, taking
    the lowest master id (``similar``). Cluster the unmatched spellings and create a ``new_master`` per cluster.
    """
    masters = tables.read("brand_master")
    aliases = tables.read("brand_alias")
    names = spellings.select(col("brand_name").alias("alias_text")).distinct()
    normalized = names.withColumn("form", normal_form(col("alias_text"))).where(
        col("form") != ""
    )
    lookups = {"form": _get_master_per_normal_form(aliases, "alias_text")}
    new = join_dimensions(
        normalized.join(aliases, "alias_text", "left_anti"),
        optional=lookups,
        spread_by="alias_text",
    )
    new = materialize(new.withColumnRenamed("brand_master_id", "same_form"))

    fuzzy_matches = _fuzzy_match_masters(
        new.where(col("same_form").isNull()).select("form"), masters
    )
    new = materialize(
        join_dimensions(new, optional={"form": fuzzy_matches}, spread_by="alias_text")
    )
    unmatched = new.where(coalesce("same_form", "similar").isNull())
    resolved = resolve_brands(
        unmatched.select(xxhash64("alias_text"), "alias_text").toDF(
            "brand_id", "brand_name"
        )
    )
    new_id = col("brand_master_id") + (
        masters.agg(F.max("brand_master_id")).first()[0] or 0
    )
    cluster_members = resolved.spellings.select(
        col("brand_name").alias("alias_text"), new_id.alias("new_master")
    )

    outcomes = ("same_form", "similar", "new_master")
    assignments = new.join(cluster_members, "alias_text", "left").select(
        "alias_text",
        coalesce(*outcomes).alias("brand_master_id"),
        coalesce(
            *[when(col(outcome).isNotNull(), outcome) for outcome in outcomes]
        ).alias("outcome"),
    )
    assignments = assign_next_ids(
        assignments, ["brand_master_id", "alias_text"], "alias_id", aliases
    )
    new_masters = resolved.masters.withColumns(
        {
            "brand_master_id": new_id,
            "is_sub_brand": lit(False),
            "active_flag": lit(True),
        }
    )
    new_aliases = assignments.withColumns(
        {"alias_source": lit(alias_source), "confidence": lit(1.0)}
    )
    tables.update(
        {
            "brand_master": masters.union(new_masters.to(masters.schema)),
            "brand_alias": aliases.union(new_aliases.to(aliases.schema)),
        }
    )
    return assignments.select("alias_text", "outcome")


def brand_master_update(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add the scraped brand spellings to the stored masters, and return every alias with its match outcome."""
    warehouse = open_warehouse(spark, warehouse_dir)
    source = open_tables(spark, data_dir)
    spellings = source.read("raw_catalog").select(
        brand_from_title(col("product_name")).alias("brand_name")
    )
    tables = StagedTables(warehouse, source)
    if not tables.is_loaded("brand_master"):
        cover_brands(tables, tables.read("dim_brand"))
    alias_outcomes = append_brand_aliases(tables, spellings, "raw_catalog")
    warehouse.publish(tables.changes)

    dimensions = {
        "brand_master_id": warehouse.read("brand_master").select(
            "brand_master_id", "brand_canonical"
        )
    }
    aliases = join_dimensions(
        warehouse.read("brand_alias"), optional=dimensions, spread_by="alias_id"
    )
    outcome = coalesce("outcome", lit("kept")).alias("outcome")
    joined = aliases.join(alias_outcomes, "alias_text", "left")
    return joined.select("alias_text", "brand_master_id", "brand_canonical", outcome)


def brand_master_link(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rewrite the products with a refreshed ``brand_master_id``, and return each product's canonical brand.

    Existing master ids and aliases are preserved, and new brands are added incrementally. Masters are built
    from scratch only if none exist.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    source = open_tables(spark, data_dir)
    tables = StagedTables(warehouse, source)
    tables.update({name: source.read(name) for name in ("dim_brand", "dim_product")})
    with step_scratch(spark):
        cover_brands(tables, tables.read("dim_brand"))
        brand_tables = {
            name: tables.read(name) for name in ("brand_master", "brand_alias")
        }
        warehouse.publish(
            {
                **brand_tables,
                "dim_product": load_stored_brands(tables).link(
                    tables.read("dim_product")
                ),
            }
        )
    dimensions = {
        "brand_master_id": warehouse.read("brand_master").select(
            "brand_master_id", "brand_canonical"
        )
    }
    products = join_dimensions(
        warehouse.read("dim_product"), optional=dimensions, spread_by="product_id"
    )
    return products.select(
        "product_id", "brand_id", "brand_master_id", "brand_canonical"
    )


def _get_master_per_normal_form(df: DataFrame, name_column: str) -> DataFrame:
    grouped = df.groupBy(normal_form(col(name_column)).alias("form"))
    return materialize(grouped.agg(F.min("brand_master_id").alias("brand_master_id")))


def _fuzzy_match_masters(forms: DataFrame, masters: DataFrame) -> DataFrame:
    """Fuzzy match each ``form`` against canonical names, and return the lowest matching master id as ``similar``."""
    canonical = _get_master_per_normal_form(masters, "brand_canonical")
    pairs = find_similar_pairs(
        forms.union(canonical.select("form")),
        "form",
        MIN_MATCH_SCORE,
        MAX_MATCH_LENGTH_DIFF,
    )
    directions = [("text_a", "text_b"), ("text_b", "text_a")]
    edges = array(
        *[
            struct(col(src).alias("own"), col(dst).alias("form"))
            for src, dst in directions
        ]
    )
    matches = join_dimensions(
        materialize(pairs.select(inline(edges))),
        required={"form": canonical},
        spread_by="own",
    )
    return materialize(
        matches.groupBy(col("own").alias("form")).agg(
            F.min("brand_master_id").alias("similar")
        )
    )
