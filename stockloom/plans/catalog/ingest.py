"""Ingestion of scraper output into the staging table, with raw values left unmodified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    struct,
    when,
)

from stockloom.functions.records import parse_csv_record, parse_json_record
from stockloom.operators.ordering import with_row_number
from stockloom.operators.reshape import conform_to_schema
from stockloom.schemas import SCHEMAS, SCRAPED_FIELDS
from stockloom.sources.exports import export_tables
from stockloom.sources.loads import WritableTables
from stockloom.sources.scratch import materialize
from stockloom.sources.text_files import read_files
from stockloom.sources.warehouse import open_tables, open_warehouse

STAGING_TABLE = "raw_catalog"
QUARANTINE_TABLE = "catalog_quarantine"


def ingest_feed(feed: DataFrame, warehouse: WritableTables) -> None:
    """Overwrite the staging table with the feed's valid records and the quarantine table with the rejected ones."""
    as_json, as_csv = (
        when(col("feed_format") == fmt, col("payload")) for fmt in ("json", "csv")
    )
    parsed = coalesce(
        parse_json_record(as_json, list(SCRAPED_FIELDS)),
        parse_csv_record(as_csv, len(SCRAPED_FIELDS)),
    )
    is_rejected = col("values").isNull()
    records = materialize(
        feed.withColumn("values", parsed).withColumn(
            "payload", when(is_rejected, col("payload"))
        )
    )
    fields = [
        col("values")[index].alias(name) for index, name in enumerate(SCRAPED_FIELDS)
    ]
    valid = records.where(~is_rejected).select(col("feed_id").alias("id_raw"), *fields)
    rejected = records.where(is_rejected).drop("values")
    warehouse.publish(
        {STAGING_TABLE: _conform_to_staging(valid), QUARANTINE_TABLE: rejected}
    )


def catalog_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Ingest the feed's JSON and CSV records, quarantine malformed ones, and return each with its status.

    If ``export_dir`` is set, also export both tables for other tools, overwriting the subdirectories named after them.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    ingest_feed(open_tables(spark, data_dir).read("catalog_feed"), warehouse)
    if export_dir:
        export_tables(
            spark,
            {name: warehouse.read(name) for name in (STAGING_TABLE, QUARANTINE_TABLE)},
            export_dir,
        )
    staged = warehouse.read(STAGING_TABLE).select(
        "id_raw", lit("landed").alias("status"), *SCRAPED_FIELDS.values()
    )
    rejected = warehouse.read(QUARANTINE_TABLE).select(
        col("feed_id").alias("id_raw"), lit("rejected").alias("status")
    )
    return staged.unionByName(rejected, allowMissingColumns=True)


def ingest_files(
    warehouse: WritableTables, source_dir: str, file_format: str, numbered: bool = True
) -> None:
    """Overwrite the staging table from a directory of scraped ``csv``, ``json`` or ``parquet`` files.

    If ``numbered`` is true, the files have ``id_raw`` and the staging column names. Otherwise they use the
    scraper's field names, and ids are assigned from 0 by file name and row position. Ids are fixed at ingestion
    because downstream steps depend on row order. A missing or malformed source fails the job and leaves the
    staging table unchanged.
    """
    columns = SCRAPED_FIELDS.values() if numbered else SCRAPED_FIELDS
    schema = ("id_raw bigint, " if numbered else "") + ", ".join(
        f"{name} string" for name in columns
    )
    df = read_files(warehouse.spark, source_dir, file_format, schema)
    warehouse.write(
        STAGING_TABLE,
        _conform_to_staging(df if numbered else _number_in_file_order(df)),
        mode="replace",
    )


def _number_in_file_order(df: DataFrame) -> DataFrame:
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    numbered = with_row_number(df.withColumn("place", sort_key), ["place"], "id_raw")
    return numbered.withColumn("id_raw", col("id_raw") - 1)


def _conform_to_staging(df: DataFrame) -> DataFrame:
    return conform_to_schema(
        df.withColumn("ingestion_ts", localtimestamp()),
        SCHEMAS[STAGING_TABLE],
        SCRAPED_FIELDS,
    )
