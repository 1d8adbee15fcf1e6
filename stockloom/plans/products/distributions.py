"""Price and customer age distributions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
)

from stockloom.operators.reshape import cast_decimals_to_double, union_by_name
from stockloom.operators.statistics import compute_box_stats, density, histogram
from stockloom.plans.model import load_categorised_products, load_enriched_sales
from stockloom.plans.products.assortment import get_top_members
from stockloom.session import run_in_parallel
from stockloom.sources.warehouse import open_tables

# Prices at or above these caps are excluded so that outliers do not distort the chart scale.
DISTRIBUTION_PRICE_CAP = 500
BOX_PLOT_PRICE_CAP = 300

# The quartiles plus the two price bucket boundaries.
PAID_PRICE_PERCENTILES = (25, 33, 50, 66, 75)


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of prices with a known brand and category, prices below 500, and customer ages."""
    tables = open_tables(spark, data_dir)
    classified = load_categorised_products(tables, "brand_name", "base_price").where(
        col("brand_name").isNotNull()
    )
    below_cap = tables.read("dim_product").where(
        col("base_price") < DISTRIBUTION_PRICE_CAP
    )
    series = {
        "price": partial(histogram, classified, "base_price", bins=30),
        f"price_under_{DISTRIBUTION_PRICE_CAP}": partial(
            histogram, below_cap, "base_price", bins=50
        ),
        "age": partial(histogram, tables.read("dim_customer"), "age", bins=20),
    }
    return union_by_name(
        bins.select(lit(name).alias("series"), "*")
        for name, bins in run_in_parallel(spark, series).items()
    )


def price_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Compute a kernel density estimate of list prices below 500, at 200 points by default."""
    products = open_tables(spark, data_dir).read("dim_product")
    prices = products.select(col("base_price").alias("price")).where(
        col("price") < DISTRIBUTION_PRICE_CAP
    )
    return density(prices, "price", points)


def age_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Compute a kernel density estimate of customer ages, at 200 points by default."""
    return density(open_tables(spark, data_dir).read("dim_customer"), "age", points)


def price_box_stats(
    spark: SparkSession, data_dir: str, categories: int = 10
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for prices below 300 in the largest categories (10 by default)."""
    tables = open_tables(spark, data_dir)
    top_categories = [
        row.member_name
        for row in get_top_members(tables, "category", categories).collect()
    ]
    prices = load_categorised_products(tables, "base_price").where(
        col("category_name").isin(top_categories)
        & (col("base_price") < BOX_PLOT_PRICE_CAP)
    )
    box_stats = compute_box_stats(prices, "base_price", "category_name").select(
        "category_name",
        col("value_count").alias("product_count"),
        "q1",
        col("median").alias("median_price"),
        "q3",
        "whisker_low",
        "whisker_high",
        "outlier_count",
    )
    return cast_decimals_to_double(box_stats)


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quartiles and bucket boundaries of prices paid per category in a single pass."""
    probabilities = [percentile / 100 for percentile in PAID_PRICE_PERCENTILES]
    estimates = percentile_approx(
        col("unit_price").cast("double"), probabilities, round(1 / rank_error)
    )
    return (
        load_enriched_sales(open_tables(spark, data_dir), "category_name")
        .where(col("category_name").isNotNull() & col("unit_price").isNotNull())
        .groupBy("category_name")
        .agg(
            count("*").alias("line_count"),
            map_from_arrays(lit(list(PAID_PRICE_PERCENTILES)), estimates).alias(
                "estimates"
            ),
        )
        .select("*", explode("estimates").alias("quantile_pct", "approx_price"))
        .select("category_name", "quantile_pct", "line_count", "approx_price")
    )
