"""Read-only brand audits: duplicate detection on raw brands and data quality checks on the brand master."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    min_by,
    sort_array,
    upper,
    when,
)

from stockloom.functions.brands import normal_form
from stockloom.functions.numbers import ratio_or_zero, sum_or_zero
from stockloom.operators.joins import join_dimensions
from stockloom.operators.leaders import assign_leaders
from stockloom.operators.ordering import with_row_number
from stockloom.operators.reshape import conform_to_schema, union_by_name
from stockloom.operators.similarity import find_similar_pairs
from stockloom.plans.brands.families import HOUSE_BRAND, HOUSE_SUB_BRAND
from stockloom.plans.brands.master import MIN_MATCH_SCORE, resolve_brands
from stockloom.sources.exports import export_tables
from stockloom.sources.scratch import materialize, scratch_path
from stockloom.sources.warehouse import open_tables

logger = logging.getLogger(__name__)

MIN_AUDITED_LENGTH = 3
MIN_LINKED_PERCENT = 95


def check_master(
    masters: DataFrame,
    products: DataFrame,
    house_brand: str = HOUSE_BRAND,
    sub_brand: str = HOUSE_SUB_BRAND,
) -> DataFrame:
    """Check for under-merging, over-merging and low product link coverage, returning one row per check."""
    canonical_name = col("brand_canonical")
    duplicate_count = count_if(col("count") > 1)
    family_size = count_if(upper(canonical_name).contains(house_brand.upper()))
    both_exist = bool_or(canonical_name == house_brand) & bool_or(
        canonical_name == sub_brand
    )
    linked_pct = ratio_or_zero(count("brand_master_id") * 100, count("*"))
    form_counts = masters.groupBy(normal_form(canonical_name)).count()
    return union_by_name(
        [
            form_counts.agg(
                *_check_result_columns(
                    "normalized_duplicates",
                    duplicate_count,
                    duplicate_count == 0,
                    "FAIL",
                )
            ),
            masters.agg(
                *_check_result_columns(
                    "family_distinct", family_size, both_exist, "WARNING"
                )
            ),
            products.agg(
                *_check_result_columns(
                    "link_coverage",
                    linked_pct,
                    linked_pct >= MIN_LINKED_PERCENT,
                    "FAIL",
                )
            ),
        ]
    )


def brand_master_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the stored brand master, or on a freshly resolved one if none is stored."""
    tables = open_tables(spark, data_dir)
    products = tables.read("dim_product")
    if tables.is_loaded("brand_master"):
        return check_master(
            tables.read("brand_master"),
            conform_to_schema(products, "brand_master_id bigint"),
        )
    resolved = resolve_brands(tables.read("dim_brand"))
    return check_master(resolved.masters, resolved.link(products))


def brand_dedup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise deduplication by normalisation alone in one row: raw names, normal forms and the difference."""
    return _summarize_duplicates(_load_spellings(spark, data_dir))


def brand_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normal forms shared by multiple raw brands, largest group first. These are the safest merges."""
    collisions = (
        _load_spellings(spark, data_dir)
        .groupBy(col("form").alias("normal_form"))
        .agg(
            count("*").alias("brand_count"),
            sort_array(collect_list("brand_name")).alias("spellings"),
        )
        .where(col("brand_count") > 1)
    )
    return with_row_number(
        collisions, [desc("brand_count"), "normal_form"], "list_order"
    )


def brand_colliding_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw brand with a shared normal form, to avoid collecting a large group into one row."""
    return _find_colliding_spellings(materialize(_load_spellings(spark, data_dir)))


def brand_similar_pairs(
    spark: SparkSession, data_dir: str, threshold: int = MIN_MATCH_SCORE
) -> DataFrame:
    """Return all pairs of normal forms scoring at least ``threshold``, regardless of length, for manual review."""
    pairs = find_similar_pairs(
        _load_spellings(spark, data_dir), "form", threshold
    ).toDF("form_a", "form_b", "score")
    return pairs.withColumn("length_gap", F.abs(length("form_a") - length("form_b")))


def brand_fuzzy_audit(
    spark: SparkSession,
    data_dir: str,
    threshold: int = MIN_MATCH_SCORE,
    export_dir: str | None = None,
) -> DataFrame:
    """Return clusters of near-duplicate raw brands with all their spellings, using the oldest form as leader.

    Also writes ``brand_dedup_summary`` and all ``brand_colliding_spellings`` as CSV reports to ``export_dir``
    (scratch space by default) and logs their location.
    """
    spellings = materialize(_load_spellings(spark, data_dir))
    _report_exact_duplicates(spellings, export_dir or scratch_path(spark, "audit"))

    eligible_spellings = spellings.where(length("form") >= MIN_AUDITED_LENGTH)
    forms = materialize(
        eligible_spellings.groupBy("form").agg(F.min("brand_id").alias("first_id"))
    )
    id_lookups = {
        join_key: forms.toDF(join_key, f"{join_key}_id")
        for join_key in ("text_a", "text_b")
    }
    edges = join_dimensions(
        find_similar_pairs(forms, "form", threshold), required=id_lookups
    ).select(
        least("text_a_id", "text_b_id").alias("earlier"),
        greatest("text_a_id", "text_b_id").alias("later"),
    )
    cluster_members = (
        assign_leaders(edges)
        .select("leader", explode(array("leader", "follower")).alias("first_id"))
        .distinct()
        .join(forms, "first_id")
    )
    return (
        join_dimensions(
            spellings, required={"form": cluster_members}, spread_by="brand_id"
        )
        .groupBy("leader")
        .agg(
            min_by("form", "first_id").alias("leader_form"),
            count_if(col("brand_id") == col("first_id")).alias("form_count"),
            sort_array(collect_set("brand_name")).alias("spellings"),
        )
        .drop("leader")
    )


def _load_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        open_tables(spark, data_dir)
        .read("dim_brand")
        .withColumn("form", normal_form(col("brand_name")))
    )


def _summarize_duplicates(spellings: DataFrame) -> DataFrame:
    names_per_form = spellings.groupBy("form").agg(
        count_distinct("brand_name").alias("names")
    )
    return names_per_form.agg(
        sum_or_zero("names").alias("raw_names"),
        count("*").alias("normal_forms"),
        (sum_or_zero("names") - count("*")).alias("mergeable_names"),
        count_if(col("names") > 1).alias("shared_forms"),
    )


def _find_colliding_spellings(spellings: DataFrame) -> DataFrame:
    collisions = (
        spellings.groupBy("form")
        .agg(count("*").alias("brand_count"))
        .where(col("brand_count") > 1)
    )
    brands = join_dimensions(
        spellings, required={"form": materialize(collisions)}, spread_by="brand_id"
    )
    return brands.select(
        col("form").alias("normal_form"), "brand_count", "brand_id", "brand_name"
    )


def _report_exact_duplicates(spellings: DataFrame, export_dir: str) -> None:
    summary = materialize(_summarize_duplicates(spellings))
    reports = {
        "brand_dedup_summary": summary,
        "brand_colliding_spellings": _find_colliding_spellings(spellings),
    }
    export_tables(spellings.sparkSession, reports, export_dir, "csv")
    logger.info(
        "Raw brand list: %s. Every collision is listed in %s.",
        summary.first().asDict(),
        export_dir,
    )


def _check_result_columns(
    check_name: str, observed: Column, passed: Column, failure_status: str
) -> list[Column]:
    status = when(passed, "PASS").otherwise(failure_status)
    return [
        lit(check_name).alias("check_name"),
        observed.cast("double").alias("observed"),
        status.alias("status"),
    ]
