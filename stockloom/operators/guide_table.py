"""Weighted sampling with per-group weights, using a bucketed range join (Chen and Asau, 1974).

A group's choices partition [0, 1) into ranges, and each row gets the choice whose range contains its hash. To make
this an equi-join, the interval is also bucketed into equal cells, and a choice is replicated to each cell it overlaps.
A group has at least as many cells as choices, so a row is compared with at most two choices on average. Groups with
many rows get additional cells, so neither a large group nor a heavily weighted choice creates a hot key.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    struct,
)

from stockloom.operators.alias_table import MAX_SCALED_WEIGHT
from stockloom.operators.joins import join_dimensions
from stockloom.operators.ordering import with_running_total
from stockloom.operators.sampling import uniform
from stockloom.sources.scratch import materialize

ROWS_PER_CELL = 10_000


def with_grouped_weighted_choice(
    df: DataFrame,
    keys: Sequence[str],
    weights: DataFrame,
    by: Sequence[str],
    name: str,
    seed: int,
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Add a column ``name`` with a choice from each row's group, sampled by weight and with replacement.

    ``weights`` has the ``by`` columns, the choice and its weight, in that order. There may be any number of groups,
    and null is a valid group. Weights of duplicate choices are summed, a weight of 0 or null is never drawn, and a row
    whose group has no weight gets null. A draw depends only on the seed, ``name``, the row's ``keys`` and its group's
    weights, never on ``rows_per_cell``. ``df`` is read more than once.
    """
    group = struct(*by).alias("_group")
    point = uniform(seed, lit(name), *keys).alias("_point")
    ranges = _build_cumulative_ranges(
        weights.toDF(*by, "_choice", "_weight").select(
            group, "_choice", col("_weight").cast("double")
        )
    )
    points = df.select("*", group, point)

    choice_counts = ranges.groupBy("_group").agg(count("*").alias("choices"))
    num_cells = greatest(ceil(col("count") / rows_per_cell), "choices").alias("_cells")
    group_sizes = points.groupBy("_group").count().join(choice_counts, "_group", "left")
    grids = {"_group": materialize(group_sizes.select("_group", num_cells))}

    def cell_index(column: str) -> Column:
        return floor(col(column) * col("_cells"))

    bucketed = join_dimensions(points, required=grids, spread_by="_point").withColumn(
        "_cell", cell_index("_point")
    )
    guide_table = join_dimensions(ranges, required=grids, spread_by="_low").select(
        col("_group").alias("_owner"),
        explode(sequence(cell_index("_low"), cell_index("_high"))).alias("_touched"),
        *["_choice", "_low", "_high"],
    )
    join_condition = expr(
        "_group = _owner AND _cell = _touched AND _low <= _point AND _point < _high"
    )
    other_cols = [column for column in df.columns if column != name]
    return bucketed.join(guide_table.hint("merge"), join_condition, "left").select(
        *other_cols, col("_choice").alias(name)
    )


def _build_cumulative_ranges(weights: DataFrame) -> DataFrame:
    """Return the cumulative probability range [``_low``, ``_high``) of each ``_choice`` in a ``_group``.

    Weights are scaled to integers, and one running total covers all groups. The total is exact, so adjacent ranges
    have bit-identical boundaries, and each group's last range ends at 1.
    """
    weights = materialize(weights)
    weight = col("_weight")
    min_weight, max_weight = weights.agg(F.min(weight), F.max(weight)).first()
    if min_weight is not None and not 0 <= min_weight <= max_weight < math.inf:
        raise ValueError("Weights must be finite and not negative.")
    positive = weights.where(weight > 0)
    scales = materialize(positive.groupBy("_group").agg(F.max(weight).alias("scale")))
    int_weight = greatest(
        (weight / col("scale") * MAX_SCALED_WEIGHT).cast("decimal(18,0)"), lit(1)
    )
    scaled = join_dimensions(positive, required={"_group": scales}, spread_by="_choice")
    choice_weights = scaled.groupBy("_group", "_choice").agg(
        F.sum(int_weight).alias("tickets")
    )

    cumulative = materialize(
        with_running_total(choice_weights, ["_group", "_choice"], "tickets", "end")
    )
    start = col("end") - col("tickets")
    spans = materialize(
        cumulative.groupBy("_group").agg(
            F.min(start).alias("origin"), F.sum("tickets").alias("total")
        )
    )

    def normalize(offset: Column) -> Column:
        return (offset - col("origin")).cast("double") / col("total").cast("double")

    bounds = [normalize(start).alias("_low"), normalize(col("end")).alias("_high")]
    with_spans = join_dimensions(
        cumulative, required={"_group": spans}, spread_by="_choice"
    )
    return materialize(with_spans.select("_group", "_choice", *bounds))
