"""Test that every job or report expressible in plain SQL returns exactly the same rows as DuckDB."""

from importlib import import_module

import pytest

from stockloom.cli import JOBS, JOB_MODULES
from tests.support import assert_matches_sql, plan_of

STATEMENTS = {
    name: statement
    for job_module in JOB_MODULES
    for name in job_module.__all__
    if (
        statement := getattr(
            import_module(f"{job_module.__name__}.sql"), name.upper(), None
        )
    )
}

# Plans that return rows even on empty input, or that first derive bin edges or offsets from the input.
EMPTY_INPUT_PLANS = (
    "basket_rules",
    "brand_dedup_summary",
    "calendar_dimension",
    "customer_pareto",
    "dashboard_filter_summary",
    "executive_card",
    "feature_correlation",
    "filter_domains",
    "margin_matrix",
    "premium_brands",
    "price_box_stats",
    "price_density",
    "price_response",
    "product_bundles",
    "revenue_mom",
    "revenue_split_tree",
    "sales_kpis",
    "segment_shares",
    "validated_batch_load",
    "value_histograms",
    "volume_audit",
    "warehouse_sql_tables",
)

# Together, these plans exercise a shuffle join against every kind of dimension.
JOIN_HEAVY_PLANS = (
    "sales_star",
    "sliced_measures",
    "brand_rank_by_month",
    "days_since_restock",
    "brand_rebuild",
)


@pytest.mark.parametrize("name", STATEMENTS)
def test_result_matches_sql(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, STATEMENTS[name])
    assert "Cartesian" not in (plan := plan_of(result_df)) and "NestedLoop" not in plan


@pytest.mark.parametrize("name", EMPTY_INPUT_PLANS)
def test_result_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), empty_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", JOIN_HEAVY_PLANS)
def test_result_matches_sql_without_broadcast_joins(spark, at_scale, awkward_dir, name):
    assert_matches_sql(JOBS[name](spark, awkward_dir), awkward_dir, STATEMENTS[name])
