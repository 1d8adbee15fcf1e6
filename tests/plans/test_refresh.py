import pytest

from stockloom.plans.maintenance import refresh, warehouse_refresh
from stockloom.schemas import WAREHOUSE_TABLES
from stockloom.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import assert_rows, read_table


def expected_products(data_dir: str) -> list[tuple]:
    products = brute_force.scraped_products(read_table(data_dir, "raw_catalog"))
    brands = {
        product_id: brute_force.extract_title_brand(row["product_name"])
        for product_id, row in products.items()
    }
    brand_ids = brute_force.assign_ids(brands.values())
    masters = brute_force.resolve_brand_masters(brand_ids)
    return [
        (
            product_id,
            products[product_id]["sku"],
            brand_ids.get(brand),
            brand,
            *masters.get(brand, (None, None)),
        )
        for product_id, brand in brands.items()
    ]


def stop(*_):
    raise InterruptedError


def test_interrupted_refresh_resumes_from_failed_stage(
    spark, awkward_dir, warehouse, monkeypatch, caplog
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(refresh.STAGES, "master", stop)
        warehouse_refresh(spark, awkward_dir, warehouse.root, run_id="monday")
    assert Warehouse(spark, warehouse.root).read("brand_master").isEmpty()

    with monkeypatch.context() as patch:
        patch.setitem(refresh.STAGES, "catalog", stop)
        resumed_df = warehouse_refresh(
            spark, awkward_dir, warehouse.root, run_id="monday"
        )
    assert_rows(resumed_df, expected_products(awkward_dir))

    stored_tables = Warehouse(spark, warehouse.root)
    assert set(stored_tables.names()) == {*WAREHOUSE_TABLES, refresh.CHECKLIST_TABLE}
    assert "link_coverage: FAIL" in caplog.text
    assert not stored_tables.read("analysis_rfm_segments").isEmpty()

    assert_rows(
        warehouse_refresh(spark, awkward_dir, warehouse.root),
        expected_products(awkward_dir),
    )


def test_refresh_runs_single_stage_and_rejects_unknown_stage(
    spark, awkward_dir, warehouse
):
    assert warehouse_refresh(
        spark, awkward_dir, warehouse.root, stages=["segments"]
    ).isEmpty()
    assert not Warehouse(spark, warehouse.root).read("analysis_rfm_segments").isEmpty()
    with pytest.raises(ValueError, match="Known stages"):
        warehouse_refresh(spark, awkward_dir, warehouse.root, stages=["polish"])
