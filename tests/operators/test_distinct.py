import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, explode, expr, lit, when

from stockloom.operators import distinct
from tests.support import rows_of, get_shuffle_partitionings


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where half the values are 7, a quarter are null, and the rest have few duplicates."""
    row_id = col("id")
    value = when(row_id % 2 == 0, 7).when(row_id % 4 == 1, row_id % 4001)
    return spark.range(20_000, numPartitions=8).withColumn("value", value)


def in_two_cells(rows):
    return rows.withColumn("cell", explode(array(col("id") % 3, lit(None))))


@pytest.mark.parametrize("form", ["value", "string(value)", "array(value)"])
def test_counts_and_sums_match_builtin_aggregates_with_one_shuffle_by_value(
    monkeypatch, rows, form
):
    monkeypatch.setattr(distinct, "ENTRIES_PER_TASK", 4000)
    rows = rows.withColumn("value", expr(form))
    counts_df = distinct.count_distinct_by(
        rows,
        ["cell"],
        "value",
        "values",
        entries=40_000,
        into_cells=in_two_cells,
        amounts=["id"],
    )
    (partitioning,) = get_shuffle_partitionings(counts_df, "value")
    assert ", 10)" in partitioning
    assert rows_of(counts_df) == rows_of(
        in_two_cells(rows).groupBy("cell").agg(F.sum("id"), count_distinct("value"))
    )


def test_distinct_count_is_zero_for_all_null_or_empty_input(rows):
    for input_df in (rows.where("value IS NULL"), rows.limit(0)):
        assert rows_of(
            distinct.count_distinct_by(
                input_df, [], "value", "values", entries=input_df.count()
            )
        ) == [(0,)]
