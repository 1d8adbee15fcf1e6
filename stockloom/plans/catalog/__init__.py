"""Product catalog jobs: raw ingestion, snowflake schema builds and incremental loads."""

from stockloom.plans.catalog.ingest import catalog_ingest
from stockloom.plans.catalog.jobs import (
    catalog_attributes,
    catalog_build,
    catalog_images,
    catalog_lookups,
    catalog_size_bridge,
    catalog_sizes,
)
from stockloom.plans.catalog.upsert import catalog_incremental_load, product_upsert

__all__ = [
    "catalog_attributes",
    "catalog_build",
    "catalog_images",
    "catalog_incremental_load",
    "catalog_ingest",
    "catalog_lookups",
    "catalog_size_bridge",
    "catalog_sizes",
    "product_upsert",
]
