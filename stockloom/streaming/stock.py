"""Streaming job that maintains the current stock level per store and product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockloom.operators.dedupe import keep_last
from stockloom.plans.model import needs_reorder
from stockloom.sources.loads import Load, Progress, WritableTables
from stockloom.sources.tables import Tables
from stockloom.streaming.runner import Landing, start_stream

STOCK_VIEW = "stock_levels"
STOCK_LOG = "stock_level_changes"


def start_stock_levels(
    spark: SparkSession, landing: Landing, warehouse_dir: str
) -> StreamingQuery:
    """Start a stream that tracks the latest inventory snapshot and low-stock flag per store and product.

    A late-arriving snapshot for an older date never replaces a newer one. Each micro-batch appends one row per
    store and product to a change log, and the ``stock_levels`` view returns the latest row for each.
    """

    def load_batch(
        warehouse: WritableTables, batch: DataFrame, progress: Progress
    ) -> None:
        snapshots = batch.drop("last_restock_date").withColumn(
            "is_low", needs_reorder()
        )
        warehouse.publish({STOCK_LOG: Load(merge_stock_counts(snapshots))}, progress)

    return start_stream(
        spark, "stock_levels", "fact_inventory", landing, warehouse_dir, load_batch
    )


def current_stock(tables: Tables) -> DataFrame:
    return tables.read(STOCK_VIEW)


def merge_stock_counts(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per store and product. Pre-aggregating subsets gives the same result."""
    return keep_last(
        snapshots, ["store_id", "product_id"], ["snapshot_date", "inventory_id"]
    )
