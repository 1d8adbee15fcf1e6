"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

import re
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockloom.sources.filesystem import TemporaryFolder

_application_folders: dict[str, dict[str, TemporaryFolder]] = {}
_folder_lock = threading.Lock()
_step_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "step_folder", default=None
)


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(
        TemporaryFolder(spark, f"file:{tempfile.gettempdir()}", "stockloom").location
    )
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up when the current step, or else the application, ends."""
    if folder := _step_folder.get():
        return f"{folder.location}/{prefix}-{uuid4().hex}"
    checkpoint_dir = checkpoint_folder(spark)
    with _folder_lock:
        folders = _application_folders.setdefault(spark.sparkContext.applicationId, {})
        if checkpoint_dir not in folders:
            folders[checkpoint_dir] = TemporaryFolder(
                spark, checkpoint_dir, "stockloom"
            )
        return f"{folders[checkpoint_dir].location}/{prefix}-{uuid4().hex}"


@contextmanager
def step_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit. Durable output must be written elsewhere."""
    folder = TemporaryFolder(spark, checkpoint_folder(spark), "stockloom-step")
    token = _step_folder.set(folder)
    try:
        yield
    finally:
        _step_folder.reset(token)
        folder.remove()


def release_scratch(spark: SparkSession) -> None:
    """Free a long-running application's scratch space. DataFrames backed by it can no longer be read."""
    with _folder_lock:
        for folder in _application_folders.pop(
            spark.sparkContext.applicationId, {}
        ).values():
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads from it.

    Unlike caching, this truncates the lineage, survives executor loss, allows column pruning for each
    reader, and gives the optimizer accurate size statistics.
    """
    path = scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
