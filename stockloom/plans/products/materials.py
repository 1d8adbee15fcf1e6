"""Product, sales and inventory measures by main material and available size."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode_outer,
    inline,
    lit,
    struct,
)

from stockloom.functions.measures import measures
from stockloom.functions.numbers import ratio, sum_or_zero
from stockloom.operators.distinct import count_distinct_by
from stockloom.operators.joins import join_dimensions
from stockloom.operators.reshape import cast_decimals_to_double
from stockloom.plans.model import get_latest_snapshot, load_product_sizes, load_products
from stockloom.sources.scratch import materialize
from stockloom.sources.tables import Tables
from stockloom.sources.warehouse import open_tables

DIMENSIONS = ("material", "size", "size_region")

_MEMBER_COLUMNS = ("dimension", "member_name")


def material_size_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product counts, sales and current stock by main material, size and size region.

    A product is counted in each of its sizes, so size groups overlap. Rows with no dimension member are grouped under null.
    """
    tables = open_tables(spark, data_dir)
    member_lookup = {"product_id": materialize(_load_product_members(tables))}
    sales = tables.read("fact_sales")
    measure_columns = ("line_count", "revenue", "profit")
    sales_totals = join_dimensions(
        sales.groupBy("product_id").agg(*measures(*measure_columns)),
        optional=member_lookup,
    )
    sales_totals = materialize(
        _explode_members(sales_totals)
        .groupBy(*_MEMBER_COLUMNS)
        .agg(*[F.sum(name).alias(name) for name in measure_columns])
    )
    order_lines = sales.select("transaction_id", "order_id", "product_id").dropna(
        subset="order_id"
    )
    order_counts = count_distinct_by(
        join_dimensions(
            order_lines, optional=member_lookup, spread_by="transaction_id"
        ).select("order_id", *DIMENSIONS),
        _MEMBER_COLUMNS,
        "order_id",
        "order_count",
        entries=sales_totals.agg(sum_or_zero("line_count")).first()[0],
        source=order_lines,
        into_cells=_explode_members,
    )
    current_stock = (
        get_latest_snapshot(tables.read("fact_inventory"))
        .groupBy("product_id")
        .agg(*measures("stock_on_hand"))
    )

    agg_specs = [
        (member_lookup["product_id"], [count("*").alias("product_count")]),
        (
            join_dimensions(current_stock, optional=member_lookup),
            [F.sum("stock_on_hand").alias("current_stock")],
        ),
    ]
    totals = [
        _explode_members(df).groupBy(*_MEMBER_COLUMNS).agg(*agg_exprs)
        for df, agg_exprs in agg_specs
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [*totals, sales_totals, order_counts],
    )
    merged = unioned.groupBy(*_MEMBER_COLUMNS).agg(
        *[F.max(name).alias(name) for name in unioned.columns[len(_MEMBER_COLUMNS) :]]
    )
    count_columns = ["product_count", "line_count", "order_count"]
    margin = ratio("profit", "revenue").alias("margin")
    return cast_decimals_to_double(
        merged.fillna(0, count_columns).select(
            *_MEMBER_COLUMNS,
            *count_columns,
            "revenue",
            "profit",
            margin,
            "current_stock"
        )
    )


def _load_product_members(tables: Tables) -> DataFrame:
    """Load all products with an array column of members for each of the ``DIMENSIONS``."""
    product_sizes = (
        load_product_sizes(tables)
        .groupBy("product_id")
        .agg(
            collect_set("size_label").alias("size"),
            collect_set("size_region").alias("size_region"),
        )
    )
    materials = load_products(tables, "material_main").select(
        "product_id", array("material_main").alias("material")
    )
    return materials.join(product_sizes, "product_id", "left")


def _explode_members(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per dimension member. Unlike unpivot, this preserves Spark's output partitioning."""
    passthrough_columns = [name for name in rows.columns if name not in DIMENSIONS]
    member_structs = [
        struct(lit(name).alias("dimension"), col(name).alias("member_name"))
        for name in DIMENSIONS
    ]
    return rows.select(*passthrough_columns, inline(array(*member_structs))).withColumn(
        "member_name", explode_outer("member_name")
    )
