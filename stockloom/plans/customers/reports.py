"""Customer revenue reports: RFM segments, regions, cohorts and Pareto analysis.

Segment reports recompute segments from current sales, or read the stored segments if ``use_stored`` is set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    min_by,
    struct,
    substring,
    when,
)

from stockloom.functions.dates import period_start
from stockloom.functions.measures import measures
from stockloom.functions.numbers import ratio, sum_or_zero
from stockloom.functions.segments import SEGMENT_RULES, TOP_SEGMENT
from stockloom.operators.distinct import count_distinct_by
from stockloom.operators.joins import join_dimensions
from stockloom.operators.ordering import with_rank, with_running_total
from stockloom.operators.reshape import cast_decimals_to_double
from stockloom.operators.statistics import compute_attribute_lift
from stockloom.operators.topk import top_k
from stockloom.plans.customers.rfm import get_current_segments
from stockloom.plans.model import load_products, load_enriched_sales
from stockloom.sources.scratch import materialize
from stockloom.sources.tables import Tables
from stockloom.sources.warehouse import open_tables


def segment_shares(
    spark: SparkSession, data_dir: str, use_stored: bool = False
) -> DataFrame:
    """Return customer count, revenue and their shares of the total per RFM segment, ranked by customer count."""
    segments = materialize(
        get_current_segments(open_tables(spark, data_dir), use_stored)
        .groupBy("customer_segment")
        .agg(count("*").alias("customer_count"), F.sum("monetary").alias("revenue"))
    )
    shares = {
        "customer_share": ratio(
            "customer_count", segments.agg(F.sum("customer_count")).scalar()
        ),
        "revenue_share": ratio("revenue", segments.agg(F.sum("revenue")).scalar()),
    }
    ranked = top_k(
        segments, len(SEGMENT_RULES), "customer_count", "customer_segment", "list_order"
    )
    return cast_decimals_to_double(
        ranked.withColumns(shares).select(*segments.columns, *shares, "list_order")
    )


def segment_category_matrix(
    spark: SparkSession, data_dir: str, use_stored: bool = False
) -> DataFrame:
    """Return revenue, order count and average order value by RFM segment and category group, with segment totals."""
    tables = open_tables(spark, data_dir)
    sales = tables.read("fact_sales")
    lines = join_dimensions(
        sales,
        required={
            "customer_id": get_current_segments(tables, use_stored).select(
                "customer_id", "customer_segment"
            )
        },
        optional={"product_id": load_products(tables, "category_group")},
        spread_by="transaction_id",
    )
    matrix = count_distinct_by(
        lines.select(
            "order_id",
            "customer_segment",
            "category_group",
            col("total_amount").alias("revenue"),
        ),
        ["customer_segment", "all_groups", "category_group"],
        "order_id",
        "order_count",
        entries=2 * sales.count(),
        source=sales,
        into_cells=_expand_with_total_group,
        amounts=["revenue"],
    )
    return cast_decimals_to_double(
        matrix.withColumn("aov", ratio("revenue", "order_count"))
    )


def champion_influencers(
    spark: SparkSession,
    data_dir: str,
    segment: str = TOP_SEGMENT,
    use_stored: bool = False,
) -> DataFrame:
    """Compute the lift in ``segment`` membership by frequency score, monetary score, region and preferred category."""
    tables = open_tables(spark, data_dir)
    regions = tables.read("dim_customer").select("customer_id", "customer_region")
    customers = (
        get_current_segments(tables, use_stored)
        .join(regions, "customer_id", "left")
        .join(_get_preferred_categories(tables), "customer_id", "left")
    )
    attributes = {
        "f_score": substring("rfm_segment", 2, 1),
        "m_score": substring("rfm_segment", 3, 1),
        "customer_region": col("customer_region"),
        "preferred_category": col("preferred_category"),
    }
    is_member = (col("customer_segment") == segment).cast("long")
    return compute_attribute_lift(
        customers, attributes, lit(1), is_member
    ).withColumnRenamed("case_count", "customer_count")


def customer_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by descending revenue and add the cumulative share to show revenue concentration."""
    customers = (
        open_tables(spark, data_dir)
        .read("fact_sales")
        .where(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(sum_or_zero("total_amount").alias("revenue"))
    )
    order_by = [desc("revenue"), "customer_id"]
    cumulative = with_running_total(
        customers, order_by, "revenue", "cumulative_revenue", position="list_order"
    )
    total_revenue = cumulative.agg(F.sum("revenue")).scalar()
    return cast_decimals_to_double(
        cumulative.withColumn(
            "cumulative_share", ratio("cumulative_revenue", total_revenue)
        )
    )


def join_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and buyer count by signup month. Guests and unknown customers are grouped under null."""
    cohorts = _aggregate_customer_sales(open_tables(spark, data_dir)).groupBy(
        period_start("join_date", "month").alias("join_month")
    )
    return cast_decimals_to_double(
        cohorts.agg(*measures("revenue"), count("customer_id").alias("customer_count"))
    )


def region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and its rank by customer region. Guests and unknown customers are grouped under null."""
    regions = (
        _aggregate_customer_sales(open_tables(spark, data_dir))
        .groupBy("customer_region")
        .agg(*measures("revenue"))
    )
    ranked = with_rank(regions, "revenue", "revenue_rank")
    return cast_decimals_to_double(
        ranked.withColumn("revenue_rank", col("revenue_rank").cast("int"))
    )


def _expand_with_total_group(lines: DataFrame) -> DataFrame:
    """Explode each sales line into two rows: one for its category group and one for the ``all_groups`` total."""
    exploded = lines.withColumn("all_groups", explode(lit([False, True])))
    return exploded.withColumn(
        "category_group", when(~col("all_groups"), col("category_group"))
    )


def _aggregate_customer_sales(tables: Tables) -> DataFrame:
    """Sum sales per customer ID, including null, and left join the customer dimension."""
    customer_totals = (
        tables.read("fact_sales")
        .groupBy("customer_id")
        .agg(F.sum("total_amount").alias("total_amount"))
    )
    return join_dimensions(
        customer_totals, optional={"customer_id": tables.read("dim_customer")}
    )


def _get_preferred_categories(tables: Tables) -> DataFrame:
    """Return the non-null category with the most sales lines for each customer, breaking ties alphabetically."""
    lines = load_enriched_sales(tables, "category_name")
    valid_lines = lines.where(
        col("customer_id").isNotNull() & col("category_name").isNotNull()
    )
    top_category = min_by("category_name", struct(-col("count"), "category_name"))
    counts = valid_lines.groupBy("customer_id", "category_name").count()
    return counts.groupBy("customer_id").agg(top_category.alias("preferred_category"))
