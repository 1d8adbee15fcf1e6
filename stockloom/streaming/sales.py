"""Streaming jobs for exactly-once ingestion of sales lines and incremental daily aggregates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, posexplode, to_date
from pyspark.sql.streaming import StreamingQuery

from stockloom.functions.measures import measures
from stockloom.operators.joins import join_dimensions, join_null_safe
from stockloom.operators.reshape import union_by_name
from stockloom.sources.loads import Load, Progress, WritableTables
from stockloom.sources.scratch import materialize, step_scratch
from stockloom.sources.tables import Tables
from stockloom.sources.warehouse import build_day_filter, open_tables
from stockloom.streaming.runner import Landing, cached, start_stream

SALES_TABLE = "fact_sales"
QUARANTINE_TABLE = "sales_quarantine"
DAILY_TABLE = "daily_revenue"
COUNTED_ORDERS_TABLE = "daily_revenue_orders"

_DAY_AND_CHANNEL = ["order_day", "store_type"]

# Dimensions referenced by a sales line, in foreign key validation order.
_DIMENSIONS = ("product", "store", "customer")


def start_sales_load(
    spark: SparkSession, landing: Landing, warehouse_dir: str, data_dir: str
) -> StreamingQuery:
    """Load incoming sales lines exactly once, validating foreign keys against the dimensions in ``data_dir``."""
    load_batch = partial(load_sales, data_dir=data_dir)
    return start_stream(
        spark, "sales_load", "fact_sales", landing, warehouse_dir, load_batch
    )


def start_daily_revenue(
    spark: SparkSession, landing: Landing, warehouse_dir: str, data_dir: str
) -> StreamingQuery:
    """Maintain revenue, profit, line and order counts per day and channel. Late-arriving lines update past days."""
    load_batch = partial(add_to_daily_revenue, data_dir=data_dir)
    return start_stream(
        spark, "daily_revenue", "fact_sales", landing, warehouse_dir, load_batch
    )


def load_sales(
    warehouse: WritableTables, batch: DataFrame, progress: Progress, data_dir: str
) -> None:
    """Deduplicate a batch and append it to the sales table, quarantining lines with an unknown foreign key.

    A redelivered line is identical to the original, including its date, so deduplication only scans the days
    present in the batch.
    """
    day_filter = build_day_filter(batch, "order_date")
    new_lines = batch.dropDuplicates(["transaction_id"])
    if tables := list(filter(warehouse.has, (SALES_TABLE, QUARANTINE_TABLE))):
        existing = union_by_name(
            warehouse.read_days(table, day_filter).select("transaction_id")
            for table in tables
        )
        new_lines = new_lines.join(
            _filter_by_batch_keys(batch, existing, "transaction_id"),
            "transaction_id",
            "anti",
        )

    with step_scratch(warehouse.spark):
        orphans = find_orphan_transactions(
            batch, open_tables(warehouse.spark, data_dir)
        )
        is_valid = col("status").isNull()
        with cached(new_lines.join(orphans, "transaction_id", "left")) as lines:
            changes = {
                SALES_TABLE: Load(lines.where(is_valid).drop("status")),
                QUARANTINE_TABLE: Load(lines.where(~is_valid)),
            }
            warehouse.publish(changes, progress)


def find_orphan_transactions(lines: DataFrame, dimensions: Tables) -> DataFrame:
    """Return transactions with an unknown foreign key, with a ``status`` naming the first invalid key.

    Only the product key is required to be non-null. Lines are joined to the unknown IDs rather than the known
    ones because there are usually few enough to broadcast, which avoids shuffling the lines.
    """
    keys = [f"{name}_id" for name in _DIMENSIONS]
    references = lines.select(
        "transaction_id", *keys, posexplode(array(*keys)).alias("dimension", "id")
    )
    unknown = _find_unknown_ids(
        references.dropna(subset="id"), dimensions
    ).withColumnRenamed("dimension", "unknown_in")
    joined = join_dimensions(
        references, optional={"id": unknown}, spread_by="transaction_id"
    )

    # An ID missing from several dimensions matches once per dimension. Keep only the match for the referenced one.
    is_product_null = (col("dimension") == _DIMENSIONS.index("product")) & col(
        "id"
    ).isNull()
    violations = joined.where(is_product_null | (col("unknown_in") == col("dimension")))
    status = get(lit([f"unknown_{name}" for name in _DIMENSIONS]), F.min("dimension"))
    return (
        violations.groupBy("transaction_id", *keys)
        .agg(status.alias("status"))
        .drop(*keys)
        .dropna()
        .distinct()
    )


def add_to_daily_revenue(
    warehouse: WritableTables, batch: DataFrame, progress: Progress, data_dir: str
) -> None:
    """Merge a batch into the daily revenue aggregates.

    Sums are additive, but order counts are not, because an order's lines may span batches. Counted orders are
    therefore stored too, and only orders new to their day and channel increment the count. Each is stored with
    its batch ID, so a batch replayed after a restart does not treat its own orders as already counted.
    """
    (batch_id,) = progress.values()
    stores = open_tables(warehouse.spark, data_dir).read("dim_store")
    lines = join_dimensions(
        batch, optional={"store_id": stores}, spread_by="transaction_id"
    )
    lines = lines.withColumn("order_day", to_date("order_date"))
    order_keys = [*_DAY_AND_CHANNEL, "order_id"]
    orders = lines.groupBy(*order_keys).agg(
        *measures("revenue", "profit", "line_count")
    )

    is_new = col("order_id").isNotNull()
    if warehouse.has(COUNTED_ORDERS_TABLE):
        warehouse.add_column(COUNTED_ORDERS_TABLE, "batch_no", "bigint")
        counted_orders = _filter_by_batch_keys(
            batch,
            warehouse.read_days(
                COUNTED_ORDERS_TABLE, build_day_filter(batch, "order_date")
            ),
            "order_id",
        )
        prior_orders = (
            counted_orders.where(~col("batch_no").eqNullSafe(batch_id))
            .select(*order_keys)
            .distinct()
        )
        orders = join_null_safe(
            orders,
            prior_orders.withColumn("was_counted", lit(True)),
            order_keys,
            "left",
        )
        is_new &= col("was_counted").isNull()

    with cached(orders.withColumn("order_count", is_new.cast("long"))) as orders:
        partial_totals = orders.drop("order_id", "was_counted")
        if warehouse.has(DAILY_TABLE):
            partial_totals = partial_totals.unionByName(warehouse.read(DAILY_TABLE))
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("revenue", "profit", "line_count", "order_count")
        ]
        new_orders = orders.where(col("order_count") == 1).select(*order_keys)
        changes = {
            DAILY_TABLE: partial_totals.groupBy(*_DAY_AND_CHANNEL).agg(*sum_exprs),
            COUNTED_ORDERS_TABLE: Load(
                new_orders.withColumn("batch_no", lit(batch_id).cast("long"))
            ),
        }
        warehouse.publish(changes, progress)


def _find_unknown_ids(references: DataFrame, dimensions: Tables) -> DataFrame:
    """Return the referenced IDs missing from each ``dimension``. Both joins reuse the cached distinct references."""
    join_keys = ["dimension", "id"]
    known_ids = union_by_name(
        dimensions.read(f"dim_{name}").select(lit(index), f"{name}_id").toDF(*join_keys)
        for index, name in enumerate(_DIMENSIONS)
    )
    with cached(references.select(*join_keys).distinct()) as distinct_refs:
        return materialize(
            distinct_refs.join(
                _filter_by_batch_keys(references, known_ids, *join_keys),
                join_keys,
                "anti",
            )
        )


def _filter_by_batch_keys(
    batch: DataFrame, existing: DataFrame, *keys: str
) -> DataFrame:
    """Return the rows of ``existing`` whose keys appear in the batch.

    A small batch is broadcast, which avoids shuffling ``existing``. This uses an inner join because Spark would
    push a semi join through the union and repeat it for each table in ``existing``.
    """
    return existing.join(batch.select(*keys).distinct(), list(keys))
