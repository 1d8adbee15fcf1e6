import pytest
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    lit,
    nullif,
    repeat,
    sha2,
    spark_partition_id,
    when,
)

from stockloom.operators import joins
from stockloom.operators.joins import (
    join_dimensions,
    fits_broadcast,
    hot_keys,
    count_orphan_keys,
    tiled_join,
    update_from,
)
from stockloom.sources.scratch import create_local_df, materialize
from tests.support import assert_rows, plan_of, rows_of, session_settings


@pytest.fixture
def skewed_facts(spark):
    """Return a skewed fact table where half the join keys are 7, a quarter are null, and some are orphans."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 7).when(row_id % 4 == 1, row_id % 1100)
    return spark.range(20_000, numPartitions=8).withColumn("key", key)


@pytest.fixture
def dimension(spark):
    return spark.range(1000).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )


@pytest.mark.parametrize(("kind", "how"), [("required", "inner"), ("optional", "left")])
def test_salted_join_matches_builtin_join_with_balanced_partitions(
    at_scale, skewed_facts, dimension, kind, how
):
    joined_df = join_dimensions(
        skewed_facts, **{kind: {"key": dimension}}, spread_by="id"
    )
    assert rows_of(joined_df) == rows_of(skewed_facts.join(dimension, "key", how))
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.45 * sum(partition_sizes)


def test_only_dominant_keys_are_hot(skewed_facts):
    hot_keys_by_column = hot_keys(skewed_facts, ["key", "id"])
    assert (list(hot_keys_by_column["key"]), hot_keys_by_column["id"]) == ([7], {})
    assert hot_keys(skewed_facts.limit(0), ["key"]) == {"key": {}}


def test_hot_key_threshold_decreases_with_more_shuffle_partitions(spark):
    facts_df = spark.range(2_000_000).select(
        when(col("id") % 1000 == 0, -1).otherwise(col("id")).alias("key")
    )
    assert hot_keys(facts_df, ["key"]) == {"key": {}}
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        assert list(hot_keys(facts_df, ["key"])["key"]) == [-1]


def test_highly_compressed_large_dimension_is_not_broadcast(skewed_facts, dimension):
    compressible_df = materialize(
        dimension.withColumn("text", repeat(lit("x"), 50_000))
    )
    for large_df in (
        compressible_df,
        compressible_df.withColumn("text", array("text")),
    ):
        assert not fits_broadcast(large_df)
        for spread_by in ("id", None):
            assert "Broadcast" not in plan_of(
                join_dimensions(
                    skewed_facts, optional={"key": large_df}, spread_by=spread_by
                )
            )


def test_broadcast_requires_known_size_within_threshold(spark, skewed_facts, dimension):
    materialized_df = materialize(dimension)
    assert fits_broadcast(materialized_df)
    assert "BroadcastHashJoin" in plan_of(
        join_dimensions(skewed_facts, required={"key": materialized_df}, spread_by="id")
    )
    assert not fits_broadcast(dimension)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        assert not fits_broadcast(materialized_df)


def test_wide_table_fits_broadcast_after_column_pruning(spark, dimension):
    wide_df = materialize(
        dimension.withColumn("text", sha2(col("key").cast("string"), 512))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16KB"}):
        assert fits_broadcast(wide_df.drop("text"))
        assert not fits_broadcast(wide_df)


def test_update_from_sets_null_for_unmatched_rows(spark):
    target_df = create_local_df(
        spark,
        [(1, "old", 10), (2, "old", 20), (3, "old", None)],
        "id int, link string, key int",
    )
    mapping_df = create_local_df(spark, [(10, "new")], "key int, link string")
    assert_rows(
        update_from(target_df, mapping_df, "key", "id"),
        [(1, "new", 10), (2, None, 20), (3, None, None)],
    )


def test_null_keys_count_as_orphans(spark, dimension):
    facts_df = create_local_df(spark, [(1,), (None,), (None,), (5000,)], "key long")
    assert_rows(count_orphan_keys(facts_df, dimension, "key"), [(None, 2), (5000, 1)])


def test_tiled_join_emits_each_match_once(spark):
    tile_columns = {"key": lit(1), "left_tiles": lit(3), "right_tiles": lit(4)}
    left_df, right_df = (
        spark.range(20).toDF(name).withColumns(tile_columns) for name in ("a", "b")
    )
    assert_rows(
        tiled_join(left_df, right_df, "key", "a", "b", tasks=4),
        [(1, a, b) for a in range(20) for b in range(20)],
    )


@pytest.mark.parametrize(
    "nested", ["named_struct('n', {}, 'note', string(NULL))", "array({}, NULL)"]
)
def test_salted_join_supports_nested_keys_with_different_integer_types(
    spark, at_scale, nested
):
    facts_df = spark.range(6000).selectExpr(
        "id", nested.format("int(if(id % 2 = 0, 7, id % 50))") + " AS key"
    )
    dim_df = spark.range(40).selectExpr(nested.format("id") + " AS key", "id AS found")
    joined_df = join_dimensions(facts_df, required={"key": dim_df}, spread_by="id")
    key_by_id = {row_id: row_id % 50 if row_id % 2 else 7 for row_id in range(6000)}
    assert "_salt" in plan_of(joined_df)
    assert rows_of(joined_df, "id", "found") == [
        (row_id, key) for row_id, key in key_by_id.items() if key < 40
    ]


@pytest.mark.parametrize("required", [(), ("key",), ("key", "other")])
def test_wide_fact_join_matches_builtin_join_with_bounded_partitions(
    monkeypatch, skewed_facts, dimension, required
):
    monkeypatch.setattr(joins, "FACTS_PER_TASK", 2000)
    facts_df = skewed_facts.withColumn(
        "other", when(col("id") % 5 > 0, col("id") % 1300)
    )
    dirty_dim_df = dimension.union(dimension.where("key < 9")).withColumn(
        "key", nullif("key", lit(5)).cast("int")
    )
    dimensions = {"key": dirty_dim_df, "other": dirty_dim_df.toDF("other", "twice")}
    expected_df = facts_df
    for key, dim_df in dimensions.items():
        expected_df = expected_df.join(
            dim_df, key, "inner" if key in required else "left"
        )

    required_dimensions = {key: dimensions.pop(key) for key in required}
    joined_df = joins.join_dimensions_wide(
        facts_df, required=required_dimensions, optional=dimensions, spread_by="id"
    )
    assert sorted(joined_df.columns) == sorted(expected_df.columns) and rows_of(
        joined_df, *expected_df.columns
    ) == rows_of(expected_df)
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).agg(
        count_distinct("id")
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 2500
