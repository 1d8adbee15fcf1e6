"""Top-k operators. Each task keeps only its local top k rows, which avoids a global sort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc_nulls_last,
    get,
    posexplode,
    size,
    sort_array,
    struct,
)


def first_k(df: DataFrame, k: int, order: list[Column], rank_col: str) -> DataFrame:
    """Return the first ``k`` rows by ascending ``order``, with a 1-based rank in ``rank_col``."""
    keyed_row = struct(struct(*order).alias("key"), struct(*df.columns).alias("row"))
    top_rows = (
        df.orderBy(*order)
        .limit(k)
        .agg(sort_array(collect_list(keyed_row)).alias("winners"))
    )
    return top_rows.select(posexplode("winners")).select(
        "col.row.*", (col("pos") + 1).alias(rank_col)
    )


def top_k(
    df: DataFrame,
    k: int,
    measure_col: str,
    tie_break_col: str,
    rank_col: str = "top_rank",
) -> DataFrame:
    """Return the ``k`` rows with the highest non-null ``measure_col``, breaking ties by lowest ``tie_break_col``."""
    return first_k(
        df.where(col(measure_col).isNotNull()),
        k,
        [-col(measure_col), col(tie_break_col)],
        rank_col,
    )


def mark_top_k(
    df: DataFrame, k: int, measure_col: str, key_col: str, rank_col: str = "top_rank"
) -> DataFrame:
    """Add a rank to the rows selected by ``top_k``, leaving it null for all others. ``df`` is read twice."""
    ranks = top_k(
        df.select(key_col, measure_col), k, measure_col, key_col, rank_col
    ).select(key_col, rank_col)
    return df.join(broadcast(ranks), key_col, "left")


def top_k_with_ties(
    df: DataFrame, k: int, measure_col: str, rank_col: str
) -> DataFrame:
    """Return the rows with a rank of at most ``k`` by descending ``measure_col``. Tied rows share a rank.

    Only the top ``k`` values are collected; tied rows are never shuffled, however many there are. ``df`` is
    read twice.
    """
    top_values = (
        df.orderBy(desc_nulls_last(measure_col))
        .limit(k)
        .agg(sort_array(collect_list(measure_col)))
        .scalar()
    )
    num_higher = size(F.filter("_best", lambda value: value > col(measure_col)))
    return (
        df.withColumn("_best", top_values)
        .where(col(measure_col) >= get("_best", 0))
        .select(*df.columns, (num_higher + 1).alias(rank_col))
    )
