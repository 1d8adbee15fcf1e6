"""Full refresh pipeline, from the raw catalog scrape to linked brands and customer segments."""

import logging
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from stockloom.operators.joins import join_dimensions
from stockloom.plans.brands.audit import check_master
from stockloom.plans.brands.extraction import rebuild_brands
from stockloom.plans.brands.master import store_brand_master
from stockloom.plans.catalog.snowflake import build_snowflake
from stockloom.plans.customers.rfm import store_segments
from stockloom.plans.maintenance.setup import migrate_brand_schema
from stockloom.schemas import WAREHOUSE_TABLES
from stockloom.sources.loads import WritableTables
from stockloom.sources.scratch import step_scratch
from stockloom.sources.tables import Tables
from stockloom.sources.warehouse import open_tables, open_warehouse

logger = logging.getLogger(__name__)

CHECKLIST_TABLE = "brand_master_checks"


def _build_catalog(source: Tables, warehouse: WritableTables) -> None:
    warehouse.publish(build_snowflake(source.read("raw_catalog")))


def _extract_brands(_: Tables, warehouse: WritableTables) -> None:
    rebuild_brands(warehouse.read("dim_product"), warehouse)


def _build_brand_master(_: Tables, warehouse: WritableTables) -> None:
    store_brand_master(warehouse, warehouse)


def _verify_brand_master(_: Tables, warehouse: WritableTables) -> None:
    migrate_brand_schema(warehouse)
    checks = check_master(warehouse.read("brand_master"), warehouse.read("dim_product"))
    warehouse.write(CHECKLIST_TABLE, checks, mode="replace")
    report_checklist(warehouse)


def report_checklist(warehouse: Tables) -> None:
    """Log the stored brand quality check results, with a warning for each check that did not pass."""
    for name, observed, status in warehouse.read(CHECKLIST_TABLE).collect():
        level = logging.INFO if status == "PASS" else logging.WARNING
        logger.log(level, "Brand check %s: %s (observed %g).", name, status, observed)


def _segment_customers(source: Tables, warehouse: WritableTables) -> None:
    store_segments(source.read("fact_sales"), warehouse)


STAGES: dict[str, Callable[[Tables, WritableTables], None]] = {
    "catalog": _build_catalog,
    "brands": _extract_brands,
    "master": _build_brand_master,
    "verify": _verify_brand_master,
    "segments": _segment_customers,
}


def run_stages(
    source: Tables,
    warehouse: WritableTables,
    stages: Collection[str] = tuple(STAGES),
    run_id: str | None = None,
) -> None:
    """Create any missing tables, then run the selected stages in pipeline order.

    Each stage is idempotent and publishes its tables atomically, so an interrupted refresh is safe to
    rerun. If a ``run_id`` is given, such as the business date, stages already completed under that id
    are skipped.
    """
    if unknown := set(stages) - set(STAGES):
        raise ValueError(
            f"Unknown stage {', '.join(sorted(unknown))}. Known stages: {', '.join(STAGES)}."
        )
    warehouse.create(WAREHOUSE_TABLES)
    for name in (name for name in STAGES if name in stages):
        checkpoint_key = f"refresh.{name}"
        if run_id is not None and warehouse.progress(checkpoint_key) == run_id:
            logger.info("Stage %s has already finished for run %s.", name, run_id)
            continue
        logger.info("Running stage %s.", name)
        with step_scratch(warehouse.spark):
            STAGES[name](source, warehouse)
        warehouse.publish({}, progress={checkpoint_key: run_id})
    migrate_brand_schema(warehouse)


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stages: Collection[str] = tuple(STAGES),
    run_id: str | None = None,
) -> DataFrame:
    """Refresh the catalog, brands, brand master, quality checks and segments; return products with their brands."""
    warehouse = open_warehouse(spark, warehouse_dir)
    run_stages(open_tables(spark, data_dir), warehouse, stages, run_id)
    brand_dimensions = {
        "brand_id": warehouse.read("dim_brand"),
        "brand_master_id": warehouse.read("brand_master"),
    }
    products = join_dimensions(
        warehouse.read("dim_product"), optional=brand_dimensions, spread_by="product_id"
    )
    return products.select(
        "product_id",
        "sku",
        "brand_id",
        "brand_name",
        "brand_master_id",
        "brand_canonical",
    )
