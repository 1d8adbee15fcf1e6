"""Test that row numbers, running totals, ranks and top-k results match window functions over the full table."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, when

from stockloom.operators.dedupe import keep_first, keep_last
from stockloom.operators.ordering import with_row_number, with_rank, with_running_total
from stockloom.operators.topk import mark_top_k, top_k_with_ties
from stockloom.sources.scratch import create_local_df
from tests.support import assert_rows, plan_of

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture
def rows(spark):
    rng = random.Random(2)
    amounts = [
        None,
        *[Decimal("5.00")] * 9,
        *(Decimal(pence) / 100 for pence in range(-500, 900, 100)),
    ]
    values = [
        (key, rng.choice([None, "a", "b", "b", "b"]), rng.choice(amounts))
        for key in range(600)
    ]
    return create_local_df(
        spark, values, "key long, team string, amount decimal(18,2)"
    ).repartition(5)


@pytest.mark.parametrize("by", [[], ["team"]])
def test_row_numbers_match_window_without_single_partition(rows, by):
    order_by = [desc("amount"), col("key")]
    numbered_df = with_row_number(rows, order_by, "position", by)
    expected_df = rows.withColumn(
        "position", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    assert_rows(numbered_df, expected_df.collect())
    assert "SinglePartition" not in plan_of(numbered_df)


@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_totals(rows, by):
    cumsum = F.sum(coalesce("amount", lit(0))).over(
        Window.partitionBy(*by).orderBy("key")
    )
    assert_rows(
        with_running_total(rows, ["key"], "amount", "total", by),
        rows.withColumn("total", cumsum).collect(),
    )


def test_ranks_are_shared_by_ties_and_skip_nulls(rows):
    rank = F.rank().over(Window.partitionBy("team").orderBy(desc("amount")))
    expected_df = rows.withColumn("rank", when(col("amount").isNotNull(), rank))
    assert_rows(with_rank(rows, "amount", "rank", ["team"]), expected_df.collect())


def test_row_number_handles_empty_input(rows):
    assert with_row_number(rows.limit(0), ["key"], "position").collect() == []


def test_top_k_with_and_without_ties(spark):
    df = create_local_df(
        spark,
        [("a", 5), ("c", 7), ("b", 7), ("d", 9), ("e", None)],
        "name string, score int",
    )
    expected = [
        ("d", 9, 1),
        ("b", 7, 2),
        ("c", 7, None),
        ("a", 5, None),
        ("e", None, None),
    ]
    assert_rows(mark_top_k(df, 2, "score", "name"), expected)
    assert_rows(
        top_k_with_ties(df, 2, "score", "rank"), [("d", 9, 1), ("b", 7, 2), ("c", 7, 2)]
    )
    assert top_k_with_ties(df, 10, "score", "rank").count() == 4


def test_deduplication_does_not_mix_values_across_rows(spark):
    rows = [(2, "a", 5), (1, "a", None), (3, "a", None), (4, None, 1)]
    df = create_local_df(spark, rows, "id int, key string, x int")
    assert_rows(keep_first(df, ["key"], ["id"]), [(1, "a", None), (4, None, 1)])
    assert_rows(keep_last(df, ["key"], ["id"]), [(3, "a", None), (4, None, 1)])
