"""Reshaping helpers for conforming schemas, unioning DataFrames, completing grids and adding totals."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_set,
    explode,
    grouping,
    grouping_id,
    lit,
)
from pyspark.sql.types import DecimalType, StructType

from stockloom.sources.scratch import materialize


def conform_to_schema(
    df: DataFrame, schema: str, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename any columns listed in ``aliases``, then select and cast columns to match ``schema`` exactly."""
    return df.withColumnsRenamed(dict(aliases or {})).to(StructType.fromDDL(schema))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Reports do this last so that monetary sums and comparisons stay exact."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs`` by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def complete_grid(
    df: DataFrame, row_key: str, column_key: str, members: DataFrame | None = None
) -> DataFrame:
    """Expand ``df`` to every combination of observed ``row_key`` and ``column_key`` values, filling with nulls.

    ``column_key`` must have a small, fixed domain, such as hours or months of the year. If given, ``members``
    replaces the observed ``row_key`` values.
    """
    df = materialize(df)
    members = df.select(row_key).distinct() if members is None else members
    column_values = df.agg(collect_set(column_key)).scalar()
    grid_df = members.withColumn(column_key, column_values).withColumn(
        column_key, explode(column_key)
    )
    return grid_df.join(df, [row_key, column_key], "left")


def cube_with_flags(
    df: DataFrame, flags: Mapping[str, str], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate ``df`` over every subset of the grouping keys, with a grand total even for empty input.

    ``flags`` maps each key to a boolean column that is true where the key is rolled up, which distinguishes
    a total from a null key value.
    """
    keys = list(flags)
    grouping_sets = [
        [key for bit, key in enumerate(keys) if mask >> bit & 1]
        for mask in range(1, 2 ** len(keys))
    ]
    flag_cols = [(grouping(key) == 1).alias(flag) for key, flag in flags.items()]
    subtotals_df = df.groupingSets(grouping_sets, *keys).agg(*flag_cols, *measures)
    grand_total_df = df.agg(*measures).withColumns(
        {flag: lit(True) for flag in flags.values()}
    )
    cube_df = subtotals_df.unionByName(grand_total_df, allowMissingColumns=True)
    return cube_df.select(*dict.fromkeys([*flags.values(), *cube_df.columns]))


def rollup_with_level(
    df: DataFrame, hierarchy: Sequence[str], level_col: str, measures: Sequence[Column]
) -> DataFrame:
    """Aggregate ``df`` by each prefix of ``hierarchy``, storing its length in ``level_col`` (0 is the grand total)."""
    depth = len(hierarchy) - bit_count(grouping_id())
    prefixes = [hierarchy[:length] for length in range(1, len(hierarchy) + 1)]
    subtotals_df = df.groupingSets(prefixes, *hierarchy).agg(
        depth.alias(level_col), *measures
    )
    rollup_df = subtotals_df.unionByName(
        df.agg(*measures).withColumn(level_col, lit(0)), allowMissingColumns=True
    )
    return rollup_df.select(*dict.fromkeys([level_col, *rollup_df.columns]))
