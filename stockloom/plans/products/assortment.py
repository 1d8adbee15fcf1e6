"""Product assortment reports by category, brand, price level, size and colour."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, format_number, lit, when

from stockloom.functions.numbers import ratio, sum_or_zero
from stockloom.functions.products import color_family, is_neutral_color
from stockloom.operators.joins import join_dimensions
from stockloom.operators.quantiles import compute_quantiles
from stockloom.operators.reshape import cast_decimals_to_double, union_by_name
from stockloom.operators.topk import top_k
from stockloom.plans.model import load_products
from stockloom.sources.scratch import materialize
from stockloom.sources.tables import Tables
from stockloom.sources.warehouse import open_tables

PREMIUM_QUANTILE = Fraction(3, 4)


def compute_brand_price_levels(tables: Tables) -> DataFrame:
    """Compute the average list price per raw brand and flag brands in the top quartile as premium."""
    # Dividing integer pence by an integer count rounds only once, so equal averages always compare equal.
    avg_price = ratio(F.sum("base_price") * 100, count("*") * 100)
    brand_prices = (
        tables.read("dim_product")
        .where(col("base_price").isNotNull())
        .groupBy("brand_id")
        .agg(count("*").alias("priced_products"), avg_price.alias("avg_price"))
    )
    brands = materialize(
        tables.read("dim_brand")
        .select("brand_id", "brand_name")
        .join(brand_prices, "brand_id")
    )
    premium_threshold = next(
        (
            quantile.upper
            for quantile in compute_quantiles(brands, "avg_price", [PREMIUM_QUANTILE])
        ),
        None,
    )
    return brands.withColumn(
        "is_premium_brand", col("avg_price") >= lit(premium_threshold)
    )


def premium_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average list price and a top-quartile flag for each brand with priced products."""
    return compute_brand_price_levels(open_tables(spark, data_dir))


def catalog_measures(
    spark: SparkSession, data_dir: str, dimension: str = "category"
) -> DataFrame:
    """Compute price statistics and product counts per category, brand or colour, including empty and null groups."""
    tables = open_tables(spark, data_dir)
    totals = (
        tables.read("dim_product")
        .groupBy(f"{dimension}_id")
        .agg(
            F.sum("base_price").alias("price_sum"),
            count("base_price").alias("priced"),
            F.min("base_price").alias("lowest"),
            F.max("base_price").alias("highest"),
            count("*").alias("products"),
            count_if(col("num_sizes") > 0).alias("sized"),
        )
    )
    product_count = sum_or_zero("products")
    return cast_decimals_to_double(
        totals.join(tables.read(f"dim_{dimension}"), f"{dimension}_id", "full")
        .groupBy(f"{dimension}_name")
        .agg(
            ratio(F.sum("price_sum"), F.sum("priced")).alias("avg_price"),
            F.min("lowest").alias("min_price"),
            F.max("highest").alias("max_price"),
            product_count.alias("product_count"),
            sum_or_zero("sized").alias("products_with_sizes"),
            when(product_count > 0, format_number(product_count, 0))
            .otherwise("No Products")
            .alias("selection_text"),
        )
    )


def price_bucket_share(
    spark: SparkSession, data_dir: str, by: str = "category_name"
) -> DataFrame:
    """Compute the share of each category's products in the catalog-wide Low, Mid and High price buckets."""
    group_total = F.sum("product_count").over(Window.partitionBy(by))
    return (
        load_products(open_tables(spark, data_dir), by, "price_bucket")
        .groupBy(by, "price_bucket")
        .agg(count("*").alias("product_count"))
        .withColumn("bucket_share", ratio("product_count", group_total))
    )


def size_availability(
    spark: SparkSession, data_dir: str, by: str = "category_name"
) -> DataFrame:
    """Count available product-size pairs by category and size label."""
    tables = open_tables(spark, data_dir)
    dimensions = {"product_id": load_products(tables, by)}
    product_sizes = join_dimensions(
        tables.read("bridge_product_size"), optional=dimensions, spread_by="size_id"
    )
    size_counts = join_dimensions(
        product_sizes.groupBy(by, "size_id").count(),
        optional={"size_id": tables.read("dim_size")},
    )
    return size_counts.groupBy(by, "size_label").agg(F.sum("count").alias("pair_count"))


def top_product_counts(
    spark: SparkSession, data_dir: str, members: int = 20
) -> DataFrame:
    """Return the top brands and categories by product count (20 of each by default)."""
    tables = open_tables(spark, data_dir)
    return union_by_name(
        get_top_members(tables, dimension, members).select(
            lit(dimension).alias("dimension"),
            "top_rank",
            "member_name",
            "product_count",
        )
        for dimension in ("brand", "category")
    )


def get_top_members(tables: Tables, dimension: str, limit: int) -> DataFrame:
    """Return the top ``limit`` names in the ``brand``, ``category`` or ``color`` dimension by product count."""
    join_key = f"{dimension}_id"
    counts = join_dimensions(
        tables.read("dim_product").groupBy(join_key).count(),
        required={join_key: tables.read(f"dim_{dimension}")},
    )
    grouped = counts.groupBy(col(f"{dimension}_name").alias("member_name"))
    return top_k(
        grouped.agg(F.sum("count").alias("product_count")),
        limit,
        "product_count",
        "member_name",
    )


def color_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's standard colour family and neutral flag, computed once per colour name."""
    tables = open_tables(spark, data_dir)
    color_name = col("color_name")
    colors = tables.read("dim_color").withColumns(
        {
            "color_family": color_family(color_name),
            "is_neutral": is_neutral_color(color_name),
        }
    )
    products = join_dimensions(
        tables.read("dim_product"),
        optional={"color_id": colors},
        spread_by="product_id",
    )
    return products.select(
        "product_id", "color_name", "color_family", "is_neutral"
    ).fillna({"is_neutral": False})
