"""Recency, frequency and monetary value (RFM) scoring and customer segmentation."""

import logging
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from stockloom.functions.dates import full_days_between
from stockloom.functions.numbers import sum_or_zero
from stockloom.functions.segments import score_code, segment_name
from stockloom.operators.quantiles import (
    bin_number,
    equal_frequency_probabilities,
    compute_grouped_quantiles,
)
from stockloom.operators.reshape import cast_decimals_to_double
from stockloom.sources.loads import WritableTables
from stockloom.sources.scratch import materialize
from stockloom.sources.tables import Tables
from stockloom.sources.warehouse import open_tables, open_warehouse

logger = logging.getLogger(__name__)

SEGMENT_TABLE = "analysis_rfm_segments"
NUM_SCORE_BINS = 5


def compute_rfm_metrics(lines: DataFrame) -> DataFrame:
    """Compute ``recency`` (days), ``frequency`` (distinct orders) and ``monetary`` (total spend) per customer.

    Recency is relative to the latest order in ``lines``, not the current time, and is 1 within 24 hours of that order.
    """
    customer_totals = materialize(
        lines.groupBy("customer_id").agg(
            F.max("order_date").alias("last_order"),
            count_distinct("order_id").alias("frequency"),
            sum_or_zero("total_amount").alias("monetary"),
        )
    )
    recency = (
        full_days_between(
            col("last_order"), customer_totals.agg(F.max("last_order")).scalar()
        )
        + 1
    )
    customers = customer_totals.where(col("customer_id").isNotNull())
    return customers.select(
        "customer_id", recency.alias("recency"), "frequency", "monetary"
    )


def score_customers(sales: DataFrame, rank_error: float = 0.0) -> DataFrame:
    """Run ``compute_rfm_metrics`` on non-guest sales, then add a quintile score per metric and the segment name.

    All twelve quintile boundaries are computed together in a few passes, without sorting the customers.
    """
    customers = compute_rfm_metrics(sales.where(col("customer_id").isNotNull()))
    metrics = {"r": col("recency"), "f": _frequency_sort_key(), "m": col("monetary")}
    decimal_columns = [
        column.cast("decimal(38,2)").alias(name) for name, column in metrics.items()
    ]
    unpivoted = customers.select(*decimal_columns).unpivot(
        [], list(metrics), "scale", "value"
    )
    bin_edges = compute_grouped_quantiles(
        unpivoted,
        "value",
        equal_frequency_probabilities(NUM_SCORE_BINS),
        "scale",
        rank_error=rank_error,
    )

    r_bin, f_bin, m_bin = (
        bin_number(column, bin_edges.get(name, [])) for name, column in metrics.items()
    )
    scores = {"r_score": NUM_SCORE_BINS + 1 - r_bin, "f_score": f_bin, "m_score": m_bin}
    return customers.withColumns(scores).withColumn(
        "customer_segment", segment_name(*map(col, scores))
    )


def segment_customers(sales: DataFrame) -> DataFrame:
    """Build the segment table rows, encoding the RFM scores as the three-digit ``rfm_segment`` code."""
    rfm_code = score_code(col("r_score"), col("f_score"), col("m_score")).alias(
        "rfm_segment"
    )
    return score_customers(sales).select(
        "customer_id", "recency", "frequency", "monetary", rfm_code, "customer_segment"
    )


def get_current_segments(tables: Tables, use_stored: bool = False) -> DataFrame:
    """Compute segments from current sales, or read the stored segments if ``use_stored`` is set."""
    return (
        tables.read(SEGMENT_TABLE)
        if use_stored
        else segment_customers(tables.read("fact_sales"))
    )


def store_segments(sales: DataFrame, warehouse: WritableTables) -> DataFrame:
    """Overwrite the segment table and return the new segments. Skip the write if no sale has a customer ID."""
    segments = cast_decimals_to_double(segment_customers(sales))
    if segments.isEmpty():
        logger.warning(
            "No sale has a customer, so %s was left as it is.", SEGMENT_TABLE
        )
        return segments

    warehouse.write(SEGMENT_TABLE, segments, mode="replace")
    stored_segments = warehouse.read(SEGMENT_TABLE)
    segment_counts = stored_segments.groupBy("customer_segment").count().collect()
    for segment, customer_count in sorted(
        segment_counts, key=lambda row: -row["count"]
    ):
        logger.info("Segment %s has %d customers.", segment, customer_count)
    return stored_segments


def rfm_segmentation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute RFM scores and segments for all customers with sales and write them to the warehouse."""
    sales = open_tables(spark, data_dir).read("fact_sales")
    return store_segments(sales, open_warehouse(spark, warehouse_dir))


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, rank_error: float = 0.008
) -> DataFrame:
    """Compute RFM scores in fewer passes, using approximate quintiles with relative rank error up to ``rank_error``."""
    return cast_decimals_to_double(
        score_customers(open_tables(spark, data_dir).read("fact_sales"), rank_error)
    )


def _frequency_sort_key() -> Column:
    """Build a numeric sort key that orders customers by frequency, then by 64-bit customer ID.

    Most customers share a few low frequencies, so equal-sized quintiles require a tie-breaker.
    """
    return col("frequency").cast("decimal(15,0)") * lit(Decimal(10**20)) + col(
        "customer_id"
    )
