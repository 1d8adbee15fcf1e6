"""Warehouse maintenance: setup, migration and full refresh."""

from stockloom.plans.maintenance.refresh import warehouse_refresh
from stockloom.plans.maintenance.reingest import catalog_reingest
from stockloom.plans.maintenance.setup import brand_schema_migration, warehouse_setup
from stockloom.plans.maintenance.sql_tables import warehouse_sql_tables
from stockloom.plans.maintenance.upgrade import bi_tables_publish, warehouse_upgrade

__all__ = [
    "bi_tables_publish",
    "brand_schema_migration",
    "catalog_reingest",
    "warehouse_refresh",
    "warehouse_setup",
    "warehouse_sql_tables",
    "warehouse_upgrade",
]
