import pytest
from pyspark.sql.functions import lit

from stockloom.cli import main
from stockloom.plans import quality
from stockloom.plans.quality.validated_load import (
    REASON_COLUMN,
    load_all_validated,
    load_validated,
    quarantine_table_name,
)
from stockloom.schemas import SOURCE_TABLES
from stockloom.sources.scratch import create_local_df
from stockloom.sources.warehouse import open_tables
from tests.support import rows_of, create_table_df, write_tables

ALIAS_SCHEMA = "alias_id long, brand_master_id long, alias_text string, note string"


def brands(spark, *rows):
    return create_table_df(spark, "dim_brand", rows)


def test_quarantine_load_is_lossless_and_idempotent(spark, awkward_dir, warehouse):
    source = open_tables(spark, awkward_dir)
    reports = load_all_validated(source, warehouse, SOURCE_TABLES[::-1], "quarantine")
    assert (
        load_all_validated(source, warehouse, SOURCE_TABLES[::-1], "quarantine")
        == reports
    )
    for name in SOURCE_TABLES:
        stored_df = warehouse.read(name)
        if warehouse.has(quarantine_table_name(name)):
            stored_df = stored_df.union(
                warehouse.read(quarantine_table_name(name)).drop(REASON_COLUMN)
            )
        assert rows_of(stored_df) == rows_of(source.read(name))
    assert all(
        check.passed
        for check in quality.constraint_violations(spark, warehouse.root).collect()
    )


def test_append_validates_against_stored_rows_and_prioritizes_rejection_reasons(
    spark, at_scale, warehouse
):
    masters_df = create_local_df(
        spark, [(1, "ABC"), (2, None)], "brand_master_id long, brand_canonical string"
    )
    load_validated(warehouse, "brand_master", masters_df)
    load_validated(
        warehouse,
        "brand_alias",
        create_local_df(spark, [(5, 1, "Abc", None)], ALIAS_SCHEMA),
    )
    incoming_rows = [
        (1, 1, "Abc", "duplicate"),
        (5, 1, "abc", "duplicate"),
        (6, 2, "A B C", "orphan"),
        (8, 1, "A B C", "duplicate"),
        (7, None, "A B C", "stays"),
        (9, 2, None, "null"),
    ]
    report = load_validated(
        warehouse, "brand_alias", create_local_df(spark, incoming_rows, ALIAS_SCHEMA)
    )
    assert report == ("brand_alias", 6, 1, 1, 3, True)
    assert rows_of(warehouse.read("brand_alias"), "alias_id", "note") == [
        (5, None),
        (7, "stays"),
    ]
    rejected_rows = rows_of(
        warehouse.read(quarantine_table_name("brand_alias")), "note", REASON_COLUMN
    )
    assert len(rejected_rows) == 5 and all(
        note == reason for note, reason in rejected_rows
    )


def test_strict_load_with_invalid_row_leaves_table_unchanged(spark, warehouse):
    assert load_validated(
        warehouse, "dim_brand", brands(spark, (1, "a")), "strict"
    ).published
    incoming_df = brands(spark, (2, "b"), (3, "a")).withColumn("country", lit("FR"))
    assert load_validated(warehouse, "dim_brand", incoming_df, "strict") == (
        "dim_brand",
        2,
        0,
        0,
        1,
        False,
    )
    tables = open_tables(spark, warehouse.root)
    assert tables.names() == ["dim_brand"] and rows_of(tables.read("dim_brand")) == [
        (1, "a")
    ]


def test_incoming_rows_are_read_once(spark, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    incoming_df = brands(spark, (1, "a"), (2, None), (3, "a"), (4, ""))
    report = load_validated(
        warehouse, "dim_brand", incoming_df.mapInArrow(count_rows, incoming_df.schema)
    )
    assert report == ("dim_brand", 4, 1, 0, 1, True) and rows_read.value == 4


def test_cli_continues_after_rejected_load_then_exits_with_error(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(tmp_path / "data", dim_brand=[(1, None)], dim_store=[(1,)])
    with pytest.raises(SystemExit):
        main(
            [
                "load",
                "dim_brand",
                "dim_store",
                "--validate=strict",
                "--data",
                data_dir,
                "--warehouse",
                warehouse.root,
            ]
        )
    tables = open_tables(spark, warehouse.root)
    assert (tables.read("dim_brand").count(), tables.read("dim_store").count()) == (
        0,
        1,
    )
