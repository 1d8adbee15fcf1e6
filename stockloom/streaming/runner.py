"""Exactly-once loading of micro-batches from a landing directory into the warehouse."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockloom.schemas import SCHEMAS
from stockloom.sources.loads import Progress, WritableTables
from stockloom.sources.warehouse import open_warehouse

BatchLoader = Callable[[WritableTables, DataFrame, Progress], None]


@dataclass(frozen=True)
class Landing:
    """A landing directory for incoming Parquet files.

    With a trigger ``interval``, such as ``"1 minute"``, the stream runs indefinitely; without one it processes
    the available files and stops. ``files_per_batch`` limits the micro-batch size when there is a backlog.
    """

    folder: str
    interval: str | None = None
    files_per_batch: int = 1000


def start_stream(
    spark: SparkSession,
    name: str,
    source_table: str,
    landing: Landing,
    warehouse_dir: str,
    load_batch: BatchLoader,
) -> StreamingQuery:
    """Start a stream that reads landing files with the schema of ``source_table`` and passes them to ``load_batch``.

    ``load_batch`` commits the batch ID together with its rows. When Spark replays the last batch after a
    restart, that ID shows whether it was already committed. The checkpoint is stored inside the warehouse
    so that it always stays with the tables.
    """
    progress_key = f"stream.{name}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        warehouse = open_warehouse(batch.sparkSession, warehouse_dir)
        last_committed_id = warehouse.progress(progress_key)
        if last_committed_id is not None and batch_id < last_committed_id:
            raise RuntimeError(
                f"The checkpoint of stream {name} is older than its tables."
            )
        if batch_id != last_committed_id:
            with cached(batch):
                load_batch(warehouse, batch, {progress_key: batch_id})

    trigger = (
        {"processingTime": landing.interval}
        if landing.interval
        else {"availableNow": True}
    )
    return (
        spark.readStream.schema(SCHEMAS[source_table])
        .options(maxFilesPerTrigger=landing.files_per_batch, recursiveFileLookup=True)
        .parquet(landing.folder)
        .writeStream.option("checkpointLocation", f"{warehouse_dir}/_streams/{name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse and unpersist it on exit, so long-running streams do not leak cached data."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
