"""Distributed hash counting: each block sends its partial counts and receives the corpus-wide totals.

A block partitions its sorted hashes into buckets and sends one row per bucket. With as many buckets as blocks, the
number of shuffled rows would grow quadratically with corpus size. Above a maximum fan-out, relays therefore aggregate
the partial counts of several blocks per coarse bucket, forward them to finer buckets, and route the totals back. The
row count then grows linearly with the number of blocks.
"""

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockloom.llm.arrays import Lists, run_start_mask

MAX_FAN_OUT = 8192
MAX_COUNT = 2**32 - 1

PARTIAL_COUNT_SCHEMA = "block long, bucket long, hashes binary, counts binary"
_RESPONSE_SCHEMA = "block long, bucket long, counts binary"


class Exchange(NamedTuple):
    """A shuffle over ``levels`` levels, in which each task sends to and receives from at most ``fan_out`` tasks."""

    levels: int
    fan_out: int

    @classmethod
    def among(cls, num_blocks: int, max_fan_out: int = MAX_FAN_OUT) -> "Exchange":
        if max_fan_out < 2:
            raise ValueError("The fan-out must be at least two.")
        levels = next(n for n in count(1) if max_fan_out**n >= num_blocks)
        return cls(levels, next(n for n in count(1) if n**levels >= num_blocks))

    def tally(
        self, block: int, hashes: np.ndarray, counts: np.ndarray, level: int = 1
    ) -> pa.Table:
        """Build a block's partial count rows from its distinct ascending ``hashes``, bucketed by their high 32 bits."""
        buckets = (hashes >> 32) * np.uint64(self.fan_out**level) >> 32
        offsets = np.append(np.flatnonzero(run_start_mask(buckets)), len(buckets))
        return pa.table(
            {
                "block": np.full(len(offsets) - 1, block),
                "bucket": buckets[offsets[:-1]].view(np.int64),
                # The last level needs only the low 32 bits. A collision can only overestimate a count.
                "hashes": Lists(offsets, hashes).to_binary(
                    "<u4" if level == self.levels else "<u8"
                ),
                "counts": Lists(offsets, counts).to_binary("<u4"),
            }
        )

    def answers(self, partial_counts: DataFrame, level: int = 1) -> DataFrame:
        """Return the corpus-wide ``counts`` of the hashes in each (``block``, ``bucket``) row."""
        if level == self.levels:
            return partial_counts.groupBy("bucket").applyInArrow(
                _sum_counts, _RESPONSE_SCHEMA
            )

        def merge_counts(sent: pa.Table) -> pa.Table:
            hashes, inverse = _distinct_hashes(sent)
            sums = np.minimum(
                np.bincount(inverse, Lists.from_binary(sent["counts"], "<u4").values),
                MAX_COUNT,
            )
            return self.tally(sent["relay"][0].as_py(), hashes, sums, level + 1)

        def route_totals(sent: pa.Table, responses: pa.Table) -> pa.Table:
            return _build_response(
                sent, totals_in_order(responses)[_distinct_hashes(sent)[1]]
            )

        relays = partial_counts.withColumn(
            "relay", expr(f"block div {self.fan_out}")
        ).groupBy("relay", "bucket")
        responses = self.answers(
            relays.applyInArrow(merge_counts, PARTIAL_COUNT_SCHEMA), level + 1
        )
        responses = responses.withColumn(
            "wide_bucket", expr(f"bucket div {self.fan_out}")
        )
        return relays.cogroup(responses.groupBy("block", "wide_bucket")).applyInArrow(
            route_totals, _RESPONSE_SCHEMA
        )


def totals_in_order(responses: pa.Table) -> np.ndarray:
    """Combine all responses to one block into an array of totals, in the block's original hash order."""
    return Lists.from_binary(responses.sort_by("bucket")["counts"], "<u4").values


def _sum_counts(sent: pa.Table) -> pa.Table:
    counts, low_bits = (
        Lists.from_binary(sent[name], "<u4").values for name in ("counts", "hashes")
    )
    sorted_keys = np.sort(
        low_bits.astype(np.uint64) << 32 | np.arange(len(low_bits), dtype=np.uint64)
    )
    order = sorted_keys.astype(np.uint32)
    starts = np.flatnonzero(run_start_mask(sorted_keys >> 32))
    sums = np.minimum(np.add.reduceat(counts[order], starts, dtype=np.int64), MAX_COUNT)
    totals = np.empty(len(order), np.uint32)
    totals[order] = np.repeat(sums, np.diff(starts, append=len(order)))
    return _build_response(sent, totals)


def _distinct_hashes(sent: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(
        Lists.from_binary(sent["hashes"], "<u8").values, return_inverse=True
    )


def _build_response(sent: pa.Table, totals: np.ndarray) -> pa.Table:
    offsets = Lists.from_binary(sent["counts"], "<u4").offsets
    return sent.select(["block", "bucket"]).append_column(
        "counts", Lists(offsets, totals).to_binary("<u4")
    )
