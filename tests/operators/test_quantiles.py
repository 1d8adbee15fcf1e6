import math
import random
from bisect import bisect_left
from decimal import Decimal
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql.functions import col

from stockloom.operators import quantiles as module
from stockloom.operators.quantiles import (
    bin_number,
    equal_frequency_probabilities,
    compute_grouped_quantiles,
    compute_quantiles,
)
from stockloom.sources.scratch import create_local_df
from tests.support import rows_of

PROBABILITIES = [
    Fraction(0),
    Fraction("0.33"),
    Fraction(1, 2),
    Fraction(2, 3),
    Fraction(1),
]

RNG = random.Random(4)
COLUMNS = {
    "extreme ids": (
        "long",
        [-(2**63), 2**63 - 1, *(2**62 + RNG.randrange(900) for _ in range(700))],
    ),
    "money around zero": (
        "decimal(18,2)",
        [Decimal(RNG.randrange(-300, 900)) / 100 for _ in range(1500)],
    ),
    "mostly one value": (
        "double",
        [1.5] * 900 + [RNG.lognormvariate(0, 9) for _ in range(600)],
    ),
    "tiny differences": ("double", [RNG.random() * 1e-300 for _ in range(300)]),
    "one value": ("long", [3]),
}


@pytest.mark.parametrize("name", COLUMNS)
def test_quantiles_are_exact(spark, monkeypatch, name):
    monkeypatch.setattr(module, "FINE_BINS", 16)
    data_type, values = COLUMNS[name]
    df = create_local_df(
        spark, [(value,) for value in [*values, None]], f"x {data_type}"
    )
    sorted_values = sorted(map(Fraction, values))
    for probability, quantile in zip(
        PROBABILITIES, compute_quantiles(df, "x", PROBABILITIES), strict=True
    ):
        rank = probability * (len(values) - 1)
        lower = sorted_values[math.floor(rank)]
        upper = sorted_values[math.ceil(rank)]
        assert quantile.value == lower + (upper - lower) * (rank - math.floor(rank))


def test_all_null_or_nan_input_returns_no_quantiles(spark):
    assert (
        compute_quantiles(
            create_local_df(spark, [(None,), (math.nan,)], "x double"),
            "x",
            PROBABILITIES,
        )
        == []
    )


def test_quantiles_apply_frequency_weights(spark):
    counts_df = create_local_df(spark, [(1, 3), (2, 1), (9, 4)], "x long, times long")
    assert compute_quantiles(counts_df, "x", [Fraction(1, 2)], "times")[
        0
    ].value == Fraction(11, 2)


def test_approximate_quantiles_stay_within_rank_error(spark):
    values = sorted(RNG.gauss(1000, 5) for _ in range(5000))
    df = create_local_df(
        spark, [(None, value) for value in values], "team string, x double"
    )
    edges = compute_grouped_quantiles(
        df, "x", equal_frequency_probabilities(5), "team", rank_error=0.01
    )[None]
    for probability, edge in zip(equal_frequency_probabilities(5), edges, strict=True):
        assert abs(bisect_left(values, edge.lower) - probability * 4999) <= 51


@pytest.mark.parametrize(
    "values", [list(range(1, 8)), [RNG.randrange(40) for _ in range(333)]]
)
def test_bins_match_pandas_qcut(spark, values):
    df = create_local_df(spark, list(enumerate(values)), "number int, x long")
    binned_df = df.withColumn(
        "x",
        bin_number(
            col("x"), compute_quantiles(df, "x", equal_frequency_probabilities(5))
        ),
    )
    assert rows_of(binned_df) == list(enumerate(pd.qcut(values, 5, labels=False) + 1))
