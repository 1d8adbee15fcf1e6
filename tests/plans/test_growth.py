"""Check that reports over all sales limit shuffled data and partition sizes as sales volume grows."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, spark_partition_id

from stockloom.operators import distinct, joins
from stockloom.plans import customers, dashboard, maintenance, products
from stockloom.plans.customers import sql as customers_sql
from stockloom.plans.maintenance import sql as maintenance_sql
from stockloom.plans.maintenance import sql_tables
from stockloom.sources.sql_warehouse import SqlWarehouse
from stockloom.sources.warehouse import open_tables
from stockloom.views import VIEWS, get_view_dependencies
from tests.support import (
    assert_matches_sql,
    read_table,
    rows_of,
    get_shuffle_partitionings,
    write_tables,
)


def count_order_shuffle_partitions(df: DataFrame) -> int:
    """Return the partition count of the only shuffle keyed on order_id."""
    (partitioning,) = [
        spec for spec in get_shuffle_partitionings(df, "order_id") if "order_id" in spec
    ]
    return int(re.search(r", (\d+)\)", partitioning)[1])


def test_sales_star_shuffles_fact_rows_once(spark, at_scale, awkward_dir):
    assert (
        len(
            get_shuffle_partitionings(
                dashboard.sales_star(spark, awkward_dir), "payment_method"
            )
        )
        == 1
    )


def test_sales_star_view_avoids_skew_from_null_customers_and_hot_brand(
    spark, at_scale, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        fact_sales=[
            {"transaction_id": i, "store_id": 1, "product_id": 1} for i in range(400)
        ],
        dim_product=[{"product_id": 1, "brand_id": 1, "category_id": 1}],
        dim_brand=[(1, "Tarn Wold")],
        dim_category=[(1, "Capes")],
        dim_customer=[(1, "Woman")],
        dim_store=[(1,)],
    )
    tables = open_tables(spark, data_dir)
    dfs = {name: tables.read(name) for name in get_view_dependencies("sales_star")}
    star_df = spark.sql(
        VIEWS["sales_star"], **{**dfs, "dim_store": broadcast(dfs["dim_store"])}
    )
    assert rows_of(star_df, "gender", "brand_name") == [(None, "Tarn Wold")] * 400
    assert (
        max(
            row_count
            for _, row_count in star_df.groupBy(spark_partition_id()).count().collect()
        )
        < 150
    )


def test_bucket_count_scales_with_sales_without_changing_profile(
    spark, monkeypatch, awkward_dir, tmp_path
):
    sales_count = len(read_table(awkward_dir, "fact_sales"))
    monkeypatch.setattr(sql_tables, "SALES_PER_BUCKET", sales_count // 6)
    monkeypatch.setattr(distinct, "ENTRIES_PER_TASK", sales_count // 2)
    profile_df = maintenance.warehouse_sql_tables(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(profile_df, awkward_dir, maintenance_sql.WAREHOUSE_SQL_TABLES)
    assert open_tables(spark, str(tmp_path)).progress("buckets") >= 6


@pytest.mark.parametrize("size", [0, 6000])
def test_profile_samples_table_once_and_repartitions_only_high_cardinality_ids(
    spark, monkeypatch, tmp_path, size
):
    id_specs = {
        "small_id": ("int(id % 3)", 3),
        "partly_null_id": ("nullif(id % 8, 0)", 7),
        "null_id": ("bigint(NULL)", 0),
        "hot_id": ("if(id % 2 = 0, 0, id)", 3001),
        "extreme_id": ("if(id = 0, -9223372036854775808L, 9223372036854775807L)", 2),
        "text_id": (
            "element_at(array('', '1', '01', 'a', 'A', NULL), int(id % 6 + 1))",
            5,
        ),
    }
    warehouse = SqlWarehouse(spark, str(tmp_path))
    warehouse.write(
        "lines",
        spark.range(size).selectExpr(
            *[f"{sql} AS {name}" for name, (sql, _) in id_specs.items()]
        ),
    )
    hot_keys_spy = Mock(wraps=joins.hot_keys)
    count_distinct_spy = Mock(wraps=distinct.count_distinct_by)
    monkeypatch.setattr(distinct, "ENTRIES_PER_TASK", 1000)
    monkeypatch.setattr(distinct, "count_distinct_by", count_distinct_spy)
    for module in (distinct, joins):
        monkeypatch.setattr(module, "hot_keys", hot_keys_spy, raising=False)

    distinct_counts = dict(
        rows_of(sql_tables.profile_columns(warehouse), "column_name", "distinct_ids")
    )
    assert distinct_counts == {
        name: cardinality if size else 0 for name, (_, cardinality) in id_specs.items()
    }
    assert (hot_keys_spy.call_count, count_distinct_spy.call_count) == (
        (1, 3) if size else (0, 1)
    )


def test_material_size_order_counts_scale_shuffle_partitions(
    spark, monkeypatch, at_scale, awkward_dir
):
    expected = rows_of(products.material_size_measures(spark, awkward_dir))
    entry_count = sum(line_count for _, _, _, line_count, *_ in expected)
    monkeypatch.setattr(distinct, "ENTRIES_PER_TASK", entry_count // 9)
    result_df = products.material_size_measures(spark, awkward_dir)
    assert count_order_shuffle_partitions(result_df) >= 9
    assert rows_of(result_df) == expected


def test_segment_order_counts_scale_shuffle_partitions(
    spark, monkeypatch, at_scale, awkward_dir
):
    monkeypatch.setattr(
        distinct, "ENTRIES_PER_TASK", len(read_table(awkward_dir, "fact_sales")) // 5
    )
    result_df = customers.segment_category_matrix(spark, awkward_dir)
    assert count_order_shuffle_partitions(result_df) >= 10
    assert_matches_sql(result_df, awkward_dir, customers_sql.SEGMENT_CATEGORY_MATRIX)
