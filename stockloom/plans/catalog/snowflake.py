"""Transformations from the staging table to the catalog's snowflake schema.

Products are deduplicated by SKU, keeping the first scraped row. Lookup members come from all rows, including
duplicates, so a member may have no product. Surrogate keys are assigned in order of first appearance, so the
build is deterministic for a given scrape.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    explode,
    length,
    posexplode,
)

from stockloom.functions.literals import (
    parse_description,
    parse_string_list,
    get_section_value,
)
from stockloom.functions.products import (
    clean_price,
    is_neutral_color,
    main_material,
    size_count,
    size_labels,
    size_number,
    size_region,
    sku_or_row_id,
)
from stockloom.operators.joins import join_dimensions
from stockloom.operators.ordering import with_row_number
from stockloom.plans.model import BRAND_SECTION, MATERIAL_SECTION, price_bucket
from stockloom.schemas import MONEY
from stockloom.session import run_in_parallel
from stockloom.sources.scratch import materialize

# Maps each lookup table to its member name column in the cleaned data.
LOOKUPS = {
    "brand": "brand_name",
    "category": "category_name",
    "color": "color_name",
    "material": "material_desc",
}


def clean_rows(raw: DataFrame) -> DataFrame:
    """Parse the raw fields and derive all row-level attributes."""
    sections = col("description.sections")
    return raw.withColumn(
        "description", parse_description(col("description_raw"))
    ).select(
        "id_raw",
        "product_name",
        "url",
        get_section_value(sections, BRAND_SECTION).alias("brand_name"),
        col("category_raw").alias("category_name"),
        col("color_raw").alias("color_name"),
        get_section_value(sections, MATERIAL_SECTION).alias("material_desc"),
        clean_price(col("price_raw")).alias("price"),
        clean_price(col("price_raw"), MONEY).alias("base_price"),
        size_count(col("size_raw")).alias("num_sizes"),
        (size_count(col("size_raw")) > 1).alias("has_multiple_sizes"),
        array_size(parse_string_list(col("images_raw")))
        .cast("long")
        .alias("num_images"),
        col("description.clean").alias("description_clean"),
        length("description.clean").cast("long").alias("desc_length_chars"),
        is_neutral_color(col("color_raw")).alias("has_neutral_color"),
    )


def scraped_sku() -> Column:
    return sku_or_row_id(col("sku_raw"), col("id_raw")).alias("sku")


def number_products(raw: DataFrame) -> DataFrame:
    """Return each ``sku`` with its first ``id_raw`` and an assigned ``product_id``, without shuffling wide columns."""
    first_seen = raw.groupBy(scraped_sku()).agg(F.min("id_raw").alias("id_raw"))
    return with_row_number(first_seen, ["id_raw"], "product_id")


def select_product_rows(df: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Filter ``df`` to each product's source row, adding its ``sku`` and ``product_id``."""
    return join_dimensions(df, required={"id_raw": product_ids})


def build_lookup_members(cleaned: DataFrame) -> DataFrame:
    """Return all four lookups as one table of ``dimension``, ``member_id`` and ``member_name``."""
    first_seen = (
        cleaned.select(
            "id_raw", *[col(column).alias(name) for name, column in LOOKUPS.items()]
        )
        .unpivot("id_raw", list(LOOKUPS), "dimension", "member_name")
        .where(col("member_name").isNotNull())
        .groupBy("dimension", "member_name")
        .agg(F.min("id_raw").alias("id_raw"))
    )
    members = with_row_number(first_seen, ["id_raw"], "member_id", by=["dimension"])
    return members.select("dimension", "member_id", "member_name")


def size_dimension(raw: DataFrame) -> DataFrame:
    """Return each distinct size label with its size system, numeric value and an id assigned in code point order."""
    label = col("size_label")
    labels = raw.select(
        explode(size_labels(col("size_raw"))).alias("size_label")
    ).distinct()
    return with_row_number(labels, [label], "size_id").withColumns(
        {"size_region": size_region(label), "size_numeric": size_number(label)}
    )


def build_size_bridge(
    raw: DataFrame, product_ids: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Return one row per product and size. Labels are deduplicated before exploding to avoid a shuffle."""
    labels = array_distinct(size_labels(col("size_raw")))
    product_sizes = select_product_rows(raw, product_ids).select(
        "product_id", explode(labels).alias("size_label")
    )
    bridge = join_dimensions(
        product_sizes, required={"size_label": sizes}, spread_by="product_id"
    )
    return bridge.select("product_id", "size_label", "size_id")


def build_image_dimension(raw: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Return one row per product image. Non-URL entries are dropped, leaving gaps in ``image_order``."""
    images = (
        select_product_rows(raw, product_ids)
        .select(
            "product_id",
            posexplode(parse_string_list(col("images_raw"))).alias(
                "index", "image_url"
            ),
        )
        .where(col("image_url").isNotNull())
        .select(
            "product_id",
            (col("index") + 1).cast("long").alias("image_order"),
            "image_url",
        )
    )
    return with_row_number(
        materialize(images), ["product_id", "image_order"], "image_id"
    )


def build_snowflake(raw: DataFrame) -> dict[str, DataFrame]:
    """Build the eight catalog tables, keyed by name. Long text fields are parsed once and reused."""
    steps = {
        "cleaned": partial(materialize, clean_rows(raw)),
        "numbers": partial(number_products, raw),
        "sizes": partial(size_dimension, raw),
    }
    cleaned, product_ids, sizes = run_in_parallel(raw.sparkSession, steps).values()
    members = build_lookup_members(cleaned)
    lookups = {
        name: members.where(col("dimension") == name)
        .drop("dimension")
        .toDF(f"{name}_id", column)
        for name, column in LOOKUPS.items()
    }
    tables = {f"dim_{name}": lookup for name, lookup in lookups.items()}
    tables["dim_material"] = lookups["material"].withColumn(
        "material_main", main_material(col("material_desc"))
    )
    return {
        **tables,
        "dim_size": sizes.select(
            "size_id", "size_label", "size_region", "size_numeric"
        ),
        "dim_product": _build_product_dimension(
            cleaned, product_ids, list(lookups.values())
        ),
        "bridge_product_size": build_size_bridge(raw, product_ids, sizes).drop(
            "size_label"
        ),
        "fact_product_attributes": _build_attribute_facts(
            select_product_rows(cleaned, product_ids)
        ),
    }


def _build_product_dimension(
    cleaned: DataFrame, product_ids: DataFrame, lookups: Sequence[DataFrame]
) -> DataFrame:
    """Build ``dim_product``, resolving foreign keys on a narrow projection so descriptions are joined only once."""
    names = cleaned.select("id_raw", *LOOKUPS.values())
    keys = join_dimensions(
        names, optional=dict(zip(LOOKUPS.values(), lookups)), spread_by="id_raw"
    )
    keys = select_product_rows(keys.drop(*LOOKUPS.values()), product_ids)
    return cleaned.join(keys, "id_raw").select(
        "product_id",
        "sku",
        "product_name",
        "url",
        *[f"{name}_id" for name in LOOKUPS],
        "base_price",
        "has_multiple_sizes",
        "num_sizes",
        "num_images",
        "description_clean",
    )


def _build_attribute_facts(products: DataFrame) -> DataFrame:
    count_columns = ["desc_length_chars", "num_sizes", "num_images"]
    products = materialize(
        products.select("product_id", "price", *count_columns, "has_neutral_color")
    )
    bucket = price_bucket(products, "price").alias("price_bucket")
    return products.select(
        "product_id", "price", bucket, *count_columns, "has_neutral_color"
    )
