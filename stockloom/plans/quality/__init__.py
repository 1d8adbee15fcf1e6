"""Data quality checks: row counts and key constraints."""

from stockloom.plans.quality.built_tables import built_tables_audit
from stockloom.plans.quality.constraints import constraint_violations
from stockloom.plans.quality.reconciliation import sales_reconciliation
from stockloom.plans.quality.validated_load import validated_batch_load
from stockloom.plans.quality.volumes import table_counts, volume_audit

__all__ = [
    "built_tables_audit",
    "constraint_violations",
    "sales_reconciliation",
    "table_counts",
    "validated_batch_load",
    "volume_audit",
]
