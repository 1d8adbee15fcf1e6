"""Helpers for checkpointing intermediate results and sizing groups in corpus jobs."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct

from stockloom.sources.scratch import scratch_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows holding full texts are large, so use small row groups to limit reader and writer buffer sizes.
WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 32 << 20,
}

# Estimated per-row overhead on top of the text, so that groups of empty texts are bounded too.
ROW_BYTES = 128


def store(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialise ``df`` as compressed Parquet in the shared checkpoint directory and read it back.

    The table survives executor loss, so the upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "corpus")
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.options(**WRITE_OPTIONS).partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null text becomes an empty string."""
    return documents.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def struct_excluding(df: DataFrame, *excluded: str) -> Column:
    """Pack all columns except ``excluded`` into a struct, so their names cannot collide with a job's own columns."""
    return struct(
        *[
            col(f"`{name.replace('`', '``')}`")
            for name in df.columns
            if name.lower() not in excluded
        ]
    )


def group_count(documents: DataFrame, group_bytes: int) -> int:
    """Return the number of groups needed for each to hold about ``group_bytes`` of text."""
    total_bytes = (
        select_id_and_text(documents)
        .agg(F.sum(octet_length("text") + ROW_BYTES))
        .first()[0]
    )
    return max(1, math.ceil((total_bytes or 0) / group_bytes))
