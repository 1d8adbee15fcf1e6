"""Plan transfers of surplus stock to stores with low stock."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, lead, when

from stockloom.operators.dedupe import keep_last
from stockloom.plans.model import get_latest_matching_snapshot, stock_rows
from stockloom.sources.warehouse import open_tables


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers that clear low-stock alerts using other stores' surplus, without triggering new alerts.

    The last count per store and product in the latest snapshot is compared with a target of ``reorder_point + 1``.
    The largest deficit is filled first, from the largest surplus, with ties broken by lowest store id.
    """
    tables = open_tables(spark, data_dir)
    counts = get_latest_matching_snapshot(tables, stock_rows(tables))
    surplus = (col("stock_on_hand") - col("reorder_point") - 1).alias("surplus")
    keys = ["product_id", "store_id"]
    return match_surpluses_to_deficits(
        keep_last(counts.select(*keys, "inventory_id", surplus), keys, ["inventory_id"])
    )


def match_surpluses_to_deficits(store_products: DataFrame) -> DataFrame:
    """For each product, match stores with a positive ``surplus`` to stores with a negative one.

    Separate running totals of surpluses and deficits define interval boundaries. Each interval between consecutive
    boundaries is one transfer, between the source and destination stores whose cumulative ranges cover it. This needs
    only one row per store and product and avoids a pairwise join of stores.
    """
    has_surplus = col("surplus") > 0
    quantity = F.abs("surplus")
    allocation_window = Window.partitionBy("product_id", has_surplus).orderBy(
        quantity.desc(), "store_id"
    )
    imbalances = store_products.where(col("surplus") != 0).repartition("product_id")
    running_totals = imbalances.withColumn(
        "end", F.sum(quantity).over(allocation_window)
    )
    descending_window = Window.partitionBy("product_id").orderBy(desc("end"))

    def backfill_store_id(condition: Column) -> Column:
        return last(when(condition, col("store_id")), ignorenulls=True).over(
            descending_window
        )

    transfers = running_totals.select(
        "product_id",
        backfill_store_id(has_surplus).alias("from_store_id"),
        backfill_store_id(~has_surplus).alias("to_store_id"),
        (col("end") - lead("end", default=0).over(descending_window)).alias("units"),
    )
    return transfers.dropna().where(col("units") > 0)
