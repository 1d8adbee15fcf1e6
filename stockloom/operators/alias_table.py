"""Weighted sampling from a table of choices of any size, using Walker's alias method.

Every choice gets one slot of equal capacity. A light choice underfills its slot, and one heavy choice fills the rest.
Sampling picks a slot uniformly and then one of its two choices, so it is a single equi-join with no key skew.
The slots are filled using prefix sums instead of a loop (Hübschle-Schneider and Sanders, 2019).
"""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from stockloom.operators.joins import join_dimensions
from stockloom.operators.ordering import with_running_total
from stockloom.operators.sampling import uniform
from stockloom.sources.scratch import materialize

# Weights are scaled to integers, the largest to this value, so their sums do not depend on summation order.
MAX_SCALED_WEIGHT = 10**17


def with_weighted_choice(
    rows: DataFrame,
    keys: Sequence[str],
    weights: DataFrame,
    output_column: str,
    seed: int,
) -> DataFrame:
    """Add ``output_column`` with one choice per row, sampled with replacement in proportion to its weight.

    ``weights`` has two columns: the choice, then its weight. Weights of duplicate choices are summed, and a weight of
    0 or null is never sampled. If no weight is positive, the output is null. A row's sample depends only on the seed,
    ``output_column``, its ``keys`` and the weights, so samples in differently named columns are independent.
    """
    alias_table = build_alias_table(weights)
    hash_columns = [lit(output_column), *keys]
    slot = (
        pmod(
            xxhash64(lit(seed), lit("slot"), *hash_columns),
            lit(max(alias_table.count(), 1)),
        )
        + 1
    )
    slot_lookup = alias_table.select(
        col("slot").alias("_slot"), struct("choice", "share", "alias").alias("_held")
    )
    joined = join_dimensions(
        rows.withColumn("_slot", slot),
        optional={"_slot": slot_lookup},
        spread_by=keys[0],
    )
    slot_entry = col("_held")
    choice = when(
        uniform(seed, lit("side"), *hash_columns) < slot_entry["share"],
        slot_entry["choice"],
    ).otherwise(slot_entry["alias"])
    return joined.withColumn(output_column, choice).drop("_slot", "_held")


def build_alias_table(weights: DataFrame) -> DataFrame:
    """Build one row per 1-based ``slot``: its ``choice``, that choice's probability ``share``, and its ``alias``."""
    scaled_weights = _quantize_weights(weights)
    choice_count, total_weight = scaled_weights.agg(
        count("*"), F.sum("tickets")
    ).first()
    capacity = lit(
        Decimal(-(-int(total_weight) // choice_count) if choice_count else 1)
    )

    # Compute separate prefix sums of the light choices' deficits and the heavy choices' surpluses.
    is_heavy = col("tickets") > capacity
    imbalances = scaled_weights.select(
        "choice",
        is_heavy.alias("is_heavy"),
        F.abs(col("tickets") - capacity).alias("length"),
    )
    intervals = materialize(
        with_running_total(
            imbalances, ["choice"], "length", "end", by=["is_heavy"], position="number"
        )
    )

    # Each deficit is filled entirely by the heavy choice whose surplus interval covers its start. This may leave a
    # deficit in that choice's own slot, which the next heavy choice fills. So in sweep order, every alias is the
    # next heavy choice after those seen so far.
    sweep_point = when(col("is_heavy"), col("end")).otherwise(
        col("end") - col("length")
    )
    events = intervals.withColumns(
        {"point": sweep_point, "heavy": col("is_heavy").cast("long")}
    )
    ranked_events = with_running_total(
        events, ["point", desc("heavy"), "number"], "heavy", "heavies", position="slot"
    )
    last_light = when(col("is_heavy"), col("slot") - col("heavies"))
    neighbour_lookups = {
        "next_heavy": intervals.where("is_heavy")
        .select("number", struct("choice"))
        .toDF("next_heavy", "filler"),
        "last_light": intervals.where("NOT is_heavy")
        .select("number", "end")
        .toDF("last_light", "filled"),
    }
    ranked_events = ranked_events.withColumns(
        {"next_heavy": col("heavies") + 1, "last_light": last_light}
    )
    deficit = when(col("is_heavy"), col("filled") - col("end")).otherwise(col("length"))
    share = 1 - deficit.cast("double") / capacity.cast("double")
    alias = coalesce("filler", struct("choice"))["choice"]
    slots = join_dimensions(ranked_events, optional=neighbour_lookups, spread_by="slot")
    return materialize(
        slots.select("slot", "choice", share.alias("share"), alias.alias("alias"))
    )


def _quantize_weights(weights: DataFrame) -> DataFrame:
    weight = col("weight")
    weights = materialize(
        weights.toDF("choice", "weight").withColumn("weight", weight.cast("double"))
    )
    min_weight, max_weight = weights.agg(F.min(weight), F.max(weight)).first()
    if min_weight is not None and not 0 <= min_weight <= max_weight < math.inf:
        raise ValueError("Weights must be finite and not negative.")
    scaled_weight = greatest(
        (weight / (max_weight or 1) * MAX_SCALED_WEIGHT).cast("decimal(18,0)"), lit(1)
    )
    return materialize(
        weights.where(weight > 0)
        .groupBy("choice")
        .agg(F.sum(scaled_weight).alias("tickets"))
    )
