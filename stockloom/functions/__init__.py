"""Reusable column expressions that take and return Columns, for use in any select or aggregation."""
