"""Price and margin reports: product metrics, what-if pricing and profit driver analysis."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
)

from stockloom.functions.dates import period_start
from stockloom.functions.measures import measures
from stockloom.functions.products import is_neutral_color
from stockloom.operators.fixed_effects import fit_fixed_effects
from stockloom.operators.joins import join_dimensions
from stockloom.operators.logistic import fit_adjusted_odds
from stockloom.operators.quantiles import (
    bin_label,
    bin_number,
    equal_frequency_probabilities,
    compute_quantiles,
)
from stockloom.operators.reshape import cast_decimals_to_double
from stockloom.operators.statistics import (
    compute_attribute_lift,
    compute_correlations,
    fit_line,
)
from stockloom.operators.topk import top_k_with_ties
from stockloom.plans.model import load_products, load_enriched_sales
from stockloom.plans.products.assortment import compute_brand_price_levels
from stockloom.sources.scratch import materialize
from stockloom.sources.tables import Tables
from stockloom.sources.warehouse import open_tables

MARGIN_BANDS = ("Low", "Med", "High")


def reprice(sales: DataFrame, discount: Decimal, margin: Decimal) -> DataFrame:
    """Add what-if price, revenue, cost and profit columns by applying ``discount`` and ``margin`` to ``base_price``.

    Unit amounts are rounded to pence before being multiplied by quantity, to match point-of-sale rounding.
    """
    unit_price = F.round(col("base_price") * lit(1 - discount), 2)
    unit_cost = F.round(col("base_price") * lit(1 - margin), 2)
    return sales.withColumns(
        {
            "new_unit_price": unit_price,
            "new_unit_cost": unit_cost,
            "new_amount": unit_price * col("quantity"),
            "new_cost": unit_cost * col("quantity"),
            "new_profit": (unit_price - unit_cost) * col("quantity"),
        }
    )


def line_economics(
    spark: SparkSession,
    data_dir: str,
    discount: Decimal = Decimal("0.10"),
    margin: Decimal = Decimal("0.50"),
) -> DataFrame:
    """Compute what-if revenue, cost and profit for each sales line with a list price, given a discount and margin."""
    tables = open_tables(spark, data_dir)
    list_prices = load_products(tables, "base_price").where(
        col("base_price").isNotNull()
    )
    sales = join_dimensions(
        tables.read("fact_sales"),
        required={"product_id": list_prices},
        spread_by="transaction_id",
    )
    measure_cols = [
        "new_unit_price",
        "new_unit_cost",
        "new_amount",
        "new_cost",
        "new_profit",
    ]
    return cast_decimals_to_double(
        reprice(sales, discount, margin).select("transaction_id", *measure_cols)
    )


def price_margin_profile(
    spark: SparkSession, data_dir: str, top_n: int = 200
) -> DataFrame:
    """Return price and margin for the ``top_n`` products by revenue, including ties."""
    measure_names = ["revenue", "unit_price_sum", "avg_unit_price", "margin"]
    product_sales = _aggregate_product_sales(
        open_tables(spark, data_dir), ["price_bucket"], measure_names
    )
    return cast_decimals_to_double(
        top_k_with_ties(product_sales, top_n, "revenue", "rank").drop("rank")
    )


def sku_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price, units, revenue, profit, margin and margin band (High, Med or Low) for each SKU with sales.

    The bands are tertiles of the distinct margins, so one very common margin cannot leave a band empty.
    """
    measure_names = ["avg_unit_price", "units", "revenue", "profit", "margin"]
    sku_sales = _aggregate_product_sales(
        open_tables(spark, data_dir), ["sku", "product_name"], measure_names
    )
    edges = compute_quantiles(
        sku_sales.select("margin").distinct(),
        "margin",
        equal_frequency_probabilities(len(MARGIN_BANDS)),
    )
    return cast_decimals_to_double(
        sku_sales.withColumn(
            "margin_band", bin_label(col("margin"), edges, MARGIN_BANDS)
        )
    )


def profit_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift in the rate of above-median-profit sales lines for each product feature value."""
    outcomes, features = _profit_outcomes(open_tables(spark, data_dir))
    return compute_attribute_lift(
        outcomes, features, col("lines"), col("hits")
    ).withColumnRenamed("case_count", "line_count")


def profit_driver_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product feature's effect on the odds of above-median profit, controlling for the others."""
    outcomes, features = _profit_outcomes(open_tables(spark, data_dir))
    return fit_adjusted_odds(
        outcomes, features, col("lines"), col("hits")
    ).withColumnRenamed("case_count", "line_count")


def price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of quantity on unit price as a baseline estimate of price sensitivity."""
    sales = open_tables(spark, data_dir).read("fact_sales")
    return fit_line(sales, "unit_price", "quantity").withColumnRenamed(
        "pair_count", "line_count"
    )


def within_product_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the within-product effect of price on quantity, overall and per category group.

    Unlike ``price_response``, this controls for product and month fixed effects.
    """
    sales = load_enriched_sales(open_tables(spark, data_dir), "category_group")
    scoped_sales = sales.withColumn(
        "scope", explode(array(lit("All"), "category_group"))
    )
    month = period_start("order_date", "month")
    estimates = fit_fixed_effects(
        scoped_sales, "unit_price", "quantity", "product_id", month, col("scope")
    )
    return estimates.withColumnsRenamed(
        {"row_count": "line_count", "unit_count": "product_count"}
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line-level correlations between price, quantity, image count, size count and description length."""
    tables = open_tables(spark, data_dir)
    products = tables.read("dim_product").select(
        "product_id",
        "num_images",
        "num_sizes",
        length("description_clean").alias("desc_length_chars"),
    )
    sales = join_dimensions(
        tables.read("fact_sales"),
        optional={"product_id": products},
        spread_by="transaction_id",
    )
    return compute_correlations(
        sales,
        ["unit_price", "quantity", "num_images", "num_sizes", "desc_length_chars"],
    )


def _aggregate_product_sales(
    tables: Tables, product_cols: list[str], measure_names: list[str]
) -> DataFrame:
    totals = (
        tables.read("fact_sales").groupBy("product_id").agg(*measures(*measure_names))
    )
    product_sales = join_dimensions(
        totals, required={"product_id": load_products(tables, *product_cols)}
    )
    return materialize(
        product_sales.select("product_id", *product_cols, *measure_names)
    )


def _profit_outcomes(tables: Tables) -> tuple[DataFrame, dict[str, Column]]:
    """Return per-product counts of ``lines`` and ``hits`` (above-median-profit lines), plus feature expressions."""
    sales = tables.read("fact_sales").where(col("profit").isNotNull())
    matched_sales = join_dimensions(
        sales,
        required={"product_id": load_products(tables)},
        spread_by="transaction_id",
    )
    median = compute_quantiles(
        materialize(matched_sales.groupBy("profit").count()),
        "profit",
        [Fraction(1, 2)],
        "count",
    )
    outcomes = sales.groupBy("product_id").agg(
        count("*").alias("lines"),
        count_if(bin_number(col("profit"), median) > 1).alias("hits"),
    )

    products = join_dimensions(
        load_products(
            tables, "brand_id", "price_bucket", "category_group", "color_name"
        ),
        optional={
            "brand_id": compute_brand_price_levels(tables).select(
                "brand_id", "is_premium_brand"
            )
        },
        spread_by="product_id",
    )
    features = {
        "price_bucket": col("price_bucket"),
        "category_group": col("category_group"),
        "has_neutral_color": is_neutral_color(col("color_name")),
        "is_premium_brand": coalesce("is_premium_brand", lit(False)),
    }
    return join_dimensions(outcomes, required={"product_id": products}), features
