"""Tests for querying tables by name: Spark catalog tables (SqlWarehouse) and session views (Warehouse)."""

from pathlib import Path

import pytest

from stockloom.cli import main
from stockloom.plans import brands, dashboard, maintenance
from stockloom.plans.brands import sql as brands_sql
from stockloom.plans.dashboard import sql as dashboard_sql
from stockloom.plans.maintenance.setup import load_tables
from stockloom.schemas import SOURCE_TABLES
from stockloom.sources.loads import TableExistsError
from stockloom.sources.sql_warehouse import DEFINITION_FOLDER, SqlWarehouse
from stockloom.sources.warehouse import Warehouse, open_tables
from tests.support import assert_matches_sql, plan_of, rows_of, create_table_df

pytestmark = pytest.mark.usefixtures("session_names")


@pytest.fixture
def named(spark, tmp_path: Path) -> SqlWarehouse:
    return SqlWarehouse(spark, str(tmp_path / "the shop's tables"), buckets=3)


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir, tmp_path_factory) -> SqlWarehouse:
    warehouse = SqlWarehouse(spark, str(tmp_path_factory.mktemp("named")), buckets=3)
    warehouse.create(SOURCE_TABLES)
    load_tables(
        open_tables(spark, awkward_dir),
        warehouse,
        dict.fromkeys(SOURCE_TABLES, "append"),
    )
    return warehouse


def stores(spark, *store_ids: int):
    return create_table_df(spark, "dim_store", [(store_id,) for store_id in store_ids])


def reopen_warehouse(warehouse: SqlWarehouse):
    warehouse.spark.catalog.setCurrentDatabase("default")
    for name in warehouse.views():
        warehouse.spark.sql(f"DROP VIEW {warehouse.database}.{name}")
    for name in warehouse.names():
        warehouse.spark.sql(f"DROP TABLE {warehouse.database}.{name}")
    return open_tables(warehouse.spark, warehouse.root)


def test_unqualified_names_resolve_tables_and_star_views(spark, loaded, awkward_dir):
    loaded.use()
    assert rows_of(spark.table("fact_sales")) == rows_of(
        open_tables(spark, awkward_dir).read("fact_sales")
    )
    assert_matches_sql(
        spark.sql("SELECT * FROM sales_star"), awkward_dir, dashboard_sql.SALES_STAR
    )
    assert_matches_sql(
        spark.table("inventory_star"), awkward_dir, dashboard_sql.INVENTORY_STAR
    )
    assert (
        spark.table("sales_star").dtypes
        == dashboard.sales_star(spark, awkward_dir).dtypes
    )


def test_bucketed_join_of_sales_and_products_avoids_shuffle(
    loaded, at_scale, awkward_dir
):
    query = """SELECT product_id, count(*) AS lines, max(sku) AS sku
               FROM fact_sales JOIN dim_product USING (product_id) GROUP BY product_id"""
    joined_df = loaded.execute(query)
    assert_matches_sql(joined_df, awkward_dir, query)
    assert "Exchange" not in plan_of(joined_df) and "Bucketed: true" in plan_of(
        joined_df
    )


def test_reports_read_from_sql_warehouse(spark, loaded, awkward_dir):
    assert_matches_sql(
        dashboard.sales_kpis(spark, loaded.root), awkward_dir, dashboard_sql.SALES_KPIS
    )


def test_job_can_overwrite_its_input_tables(spark, named, awkward_dir):
    named.write("dim_product", open_tables(spark, awkward_dir).read("dim_product"))
    named.use()
    brands.brand_rebuild(spark, named.root, named.root)
    df = spark.sql(
        "SELECT product_id, brand_id, brand_name FROM dim_product LEFT JOIN dim_brand USING (brand_id)"
    )
    assert_matches_sql(df, awkward_dir, brands_sql.BRAND_REBUILD)


def test_rows_and_added_columns_persist_across_sessions(spark, named):
    assert named.create(["dim_store"]) == ["dim_store"]
    named.write("dim_store", stores(spark, 1))
    assert named.create(["dim_store"]) == []
    named.execute("ALTER TABLE dim_store ADD COLUMNS (floor_area INT)")
    named.execute(
        "INSERT INTO dim_store (store_id, floor_area) VALUES (2, :area)", area=80
    )
    assert named.add_column("dim_store", "manager", "string") and not named.add_column(
        "dim_store", "manager", "string"
    )
    reopened_df = reopen_warehouse(named).read("dim_store")
    assert rows_of(reopened_df, "store_id", "floor_area", "manager") == [
        (1, None, None),
        (2, 80, None),
    ]


def test_user_views_persist_across_sessions_and_reflect_new_rows(spark, named):
    named.write("dim_store", stores(spark, 1, 2, 3))
    named.execute("CREATE VIEW totals AS SELECT 0 AS stores")
    named.execute(
        "CREATE VIEW draft AS SELECT * FROM dim_store WHERE store_id > 1 -- not the web shop"
    )
    named.execute("ALTER VIEW draft RENAME TO branches")
    named.execute(
        "CREATE OR REPLACE VIEW totals (stores) AS WITH b AS (FROM branches) SELECT count(*) AS n FROM b"
    )
    named.execute(
        "CREATE VIEW passing WITH SCHEMA EVOLUTION AS SELECT * FROM dim_store"
    )
    named.execute("DROP VIEW passing")
    columns = named.read("branches").columns
    named.add_column("dim_store", "manager", "string")

    reopened = reopen_warehouse(named)
    reopened.write("dim_store", stores(spark, 4))
    assert (
        reopened.views() == ["branches", "totals"]
        and reopened.read("branches").columns == columns
    )
    definitions = sorted(Path(named.root, DEFINITION_FOLDER).iterdir())
    assert rows_of(reopened.execute("SELECT stores FROM totals")) == [(3,)]
    assert sorted(Path(named.root, DEFINITION_FOLDER).iterdir()) == definitions


def test_view_with_missing_column_is_skipped_until_column_is_restored(spark, named):
    named.write("dim_store", stores(spark, 1))
    named.execute("CREATE VIEW regions AS SELECT store_region FROM dim_store")
    named.write("dim_store", stores(spark, 1).drop("store_region"), mode="replace")
    reopened = reopen_warehouse(named)
    assert (
        reopened.views() == []
        and reopened.execute("SELECT * FROM dim_store").count() == 1
    )
    reopened.write("dim_store", stores(spark, 1, 2), mode="replace")
    assert reopened.read("regions").count() == 2


def test_write_rejects_table_name_that_conflicts_with_user_view(spark, named):
    named.execute("CREATE VIEW dim_store AS SELECT 1 AS store_id")
    with pytest.raises(FileExistsError, match="view"):
        named.write("dim_store", stores(spark, 2))
    assert rows_of(reopen_warehouse(named).read("dim_store")) == [(1,)]


def test_appends_leave_table_definitions_unchanged(spark, named):
    named.create(["dim_store"])
    before = sorted(Path(named.root, DEFINITION_FOLDER).iterdir())
    for store_id in range(5):
        named.write("dim_store", stores(spark, store_id))
    assert (
        sorted(Path(named.root, DEFINITION_FOLDER).iterdir()) == before
        and named.read("dim_store").count() == 5
    )


def test_replace_is_atomic_and_retains_old_files(spark, named):
    named.write("dim_store", stores(spark, 1, 2))
    original_files = set(Path(named.root).rglob("*.parquet"))
    with pytest.raises(Exception, match="stopped"):
        named.publish(
            {
                "dim_store": stores(spark, 9),
                "other": spark.sql("SELECT int(raise_error('stopped')) AS n"),
            }
        )
    with pytest.raises(TableExistsError):
        named.write("dim_store", stores(spark, 9), mode="fail")
    assert named.names() == ["dim_store"] and rows_of(
        named.read("dim_store"), "store_id"
    ) == [(1,), (2,)]

    named.write(
        "dim_store", named.read("dim_store").where("store_id = 2"), mode="replace"
    )
    assert rows_of(reopen_warehouse(named).read("dim_store"), "store_id") == [(2,)]
    assert original_files <= set(Path(named.root).rglob("*.parquet"))


def test_warehouse_types_cannot_share_root_directory(spark, named, warehouse):
    warehouse.create(["dim_store"])
    for warehouse_cls, root in (
        (SqlWarehouse, warehouse.root),
        (Warehouse, named.root),
    ):
        with pytest.raises(FileExistsError):
            warehouse_cls(spark, root)


def test_session_views_refresh_after_each_load(spark, warehouse):
    warehouse.create(["dim_store", "dim_product"])
    warehouse.use()
    writer = Warehouse(spark, warehouse.root)
    writer.write("dim_product", create_table_df(spark, "dim_product", [(7, "a")]))
    writer.write(
        "fact_inventory",
        create_table_df(spark, "fact_inventory", [(1, "2025-01-01", 3, 7)]),
    )
    assert spark.table("inventory_star").count() == 0
    writer.write("dim_store", stores(spark, 3))
    assert (
        rows_of(spark.table("inventory_star"), "sku")
        == rows_of(writer.read("inventory_star"), "sku")
        == [("a",)]
    )


def test_warehouse_sql_tables_is_idempotent(spark, named, awkward_dir):
    first_run_rows = rows_of(
        maintenance.warehouse_sql_tables(spark, awkward_dir, named.root)
    )
    assert (
        rows_of(maintenance.warehouse_sql_tables(spark, awkward_dir, named.root))
        == first_run_rows
    )


def test_cli_creates_loads_and_lists_tables(spark, tmp_path, capsys):
    root = str(tmp_path / "named")
    main(["setup", "--sql", "--buckets", "2", "--warehouse", root])
    main(["sql", "INSERT INTO dim_brand VALUES (1, 'Tarn Wold')", "--data", root])
    main(["sql", "SELECT brand_name FROM dim_brand", "--data", root])
    main(["tables", "--data", root])
    output = capsys.readouterr().out
    assert all(
        part in output
        for part in (
            "Tarn Wold",
            "table dim_brand (brand_id bigint,",
            "view sales_star (",
        )
    )
