import re
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from stockloom.operators.dedupe import keep_last
from stockloom.plans.model import read_facts_between
from stockloom.sources.filesystem import SharedPath
from stockloom.sources.loads import TableExistsError
from stockloom.sources.scratch import create_local_df
from stockloom.sources.tables import MissingTableError
from stockloom.sources.warehouse import (
    ConcurrentLoadError,
    Warehouse,
    build_day_filter,
    open_tables,
)
from tests.support import assert_rows, plan_of, rows_of, create_table_df


def test_load_modes(spark, warehouse):
    warehouse.write("numbers", spark.range(2), mode="fail")
    warehouse.write("numbers", spark.range(1))
    assert rows_of(warehouse.read("numbers")) == [(0,), (0,), (1,)]
    with pytest.raises(TableExistsError):
        warehouse.write("numbers", spark.range(9), mode="fail")
    with pytest.raises(ValueError, match="upsert"):
        warehouse.write("numbers", spark.range(9), mode="upsert")
    warehouse.write(
        "numbers", warehouse.read("numbers").where("id > 0"), mode="replace"
    )
    assert rows_of(open_tables(spark, warehouse.root).read("numbers")) == [(1,)]
    assert len(warehouse.superseded_folders()) == 2


def test_create_preserves_existing_tables(spark, warehouse):
    assert warehouse.create(["dim_brand"]) == ["dim_brand"]
    warehouse.write(
        "dim_brand",
        create_local_df(spark, [("Abc", 1)], "brand_name string, brand_id int"),
    )
    assert warehouse.create(["dim_brand", "fact_sales"]) == ["fact_sales"]
    assert rows_of(
        warehouse.sql("SELECT * FROM {dim_brand} WHERE brand_id = :id", id=1)
    ) == [(1, "Abc")]
    assert warehouse.read("fact_sales").count() == 0


def test_append_rejects_unknown_columns(spark, warehouse):
    warehouse.create(["dim_brand"])
    with pytest.raises(ValueError, match="no column id"):
        warehouse.write("dim_brand", spark.range(1))


def test_added_column_is_null_for_existing_rows(spark, warehouse):
    warehouse.write("numbers", spark.range(1))
    assert warehouse.add_column("numbers", "note", "string")
    assert not warehouse.add_column("numbers", "note", "string")
    warehouse.write(
        "numbers", create_local_df(spark, [(1, "new")], "id long, note string")
    )
    assert rows_of(warehouse.read("numbers")) == [(0, None), (1, "new")]


def test_publish_is_atomic_across_tables(spark, warehouse):
    warehouse.publish({"a": spark.range(1), "b": spark.range(1)}, {"job": 1})
    failing_df = spark.range(1).select(raise_error("stopped").cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        warehouse.publish({"a": spark.range(5), "b": failing_df}, {"job": 2})
    reopened = Warehouse(spark, warehouse.root)
    assert (
        reopened.read("a").count(),
        reopened.read("b").count(),
        reopened.progress("job"),
    ) == (1, 1, 1)


def test_reads_use_snapshot_isolation_and_conflicting_writes_fail(spark, warehouse):
    warehouse.write("a", spark.range(1))
    Warehouse(spark, warehouse.root).write("a", spark.range(3), mode="replace")
    assert warehouse.read("a").count() == 1
    with pytest.raises(ConcurrentLoadError):
        warehouse.write("a", spark.range(1))
    warehouse.write("b", spark.range(2))
    assert Warehouse(spark, warehouse.root).read("a").count() == 3


def test_merge_rewrites_only_affected_partitions(spark, warehouse):
    name = "fact_inventory"
    schema = "snapshot_date date, version int"

    def merge(*rows):
        deduplicate = partial(keep_last, keys=["snapshot_date"], order=["version"])
        warehouse.publish(
            {
                name: warehouse.merged(
                    name, create_local_df(spark, list(rows), schema), deduplicate
                )
            }
        )
        return set(warehouse.read(name).inputFiles())

    first_day = date(2025, 1, 1)
    second_day = date(2025, 1, 2)
    warehouse.write(
        name,
        create_local_df(spark, [(first_day, 1), (second_day, 1), (None, 1)], schema),
    )
    files_before = merge((first_day, 2))
    files_after = merge((second_day, 3))
    assert_rows(warehouse.read(name), [(first_day, 2), (second_day, 3), (None, 1)])
    assert len(files_before & files_after) == 2
    merge((None, 4))
    assert_rows(warehouse.read(name), [(first_day, 2), (second_day, 3), (None, 4)])


def test_date_range_and_day_filter_reads_prune_partitions(spark, warehouse):
    sales_df = create_table_df(
        spark,
        "fact_sales",
        [(day, "order", f"2025-01-0{day} 23:30") for day in range(1, 6)],
    )
    warehouse.write("fact_sales", sales_df)
    assert_rows(warehouse.read("fact_sales"), sales_df.collect())
    range_df = read_facts_between(
        warehouse, "fact_sales", date(2025, 1, 2), date(2025, 1, 2)
    )
    day_df = warehouse.read_days(
        "fact_sales",
        build_day_filter(sales_df.where("transaction_id = 2"), "order_date"),
    )
    for df in (range_df, day_df):
        assert rows_of(df, "transaction_id") == [(2,)]
        assert re.search("PartitionFilters: .*stored_day", plan_of(df))


def test_open_finds_latest_commit_without_directory_listing(
    spark, warehouse, monkeypatch
):
    warehouse.publish({})
    monkeypatch.delattr(SharedPath, "children")
    for i in range(10):
        warehouse.publish({}, {"job": i})
        assert Warehouse(spark, warehouse.root).progress("job") == i


def test_plain_parquet_read_preserves_undeclared_columns(spark, tmp_path):
    create_local_df(spark, [("kept", 1)], "note string, brand_id long").write.parquet(
        f"{tmp_path}/dim_brand.parquet"
    )
    brand = open_tables(spark, str(tmp_path)).read("dim_brand").first()
    assert brand.asDict() == {"brand_id": 1, "brand_name": None, "note": "kept"}


def test_missing_table_error_lists_available_tables(spark, tmp_path: Path):
    spark.range(1).write.parquet(str(tmp_path / "other.parquet"))
    tables = open_tables(spark, str(tmp_path))
    assert tables.read("other").count() == 1
    with pytest.raises(MissingTableError, match="Tables there: other"):
        tables.read("dim_brand")


def test_warehouse_rejects_directory_with_plain_parquet_tables(spark, empty_dir):
    with pytest.raises(FileExistsError, match="plain Parquet tables"):
        Warehouse(spark, empty_dir)
