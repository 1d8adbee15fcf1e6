import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stockloom.operators.sampling import (
    sample_exactly,
    sample_from_shared_population,
    weighted_choice,
)
from tests.support import rows_of


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(5000)
    sample = rows_of(sample_exactly(df, 300, "id", seed=1))
    assert sorted(draw for _, draw in sample) == list(range(1, 301))
    assert sample == rows_of(sample_exactly(df.repartition(7), 300, "id", seed=1))
    assert sample != rows_of(sample_exactly(df, 300, "id", seed=2))


@pytest.mark.parametrize("population", [0, 7, 10, 11, 21, 90])
def test_samples_uniformly_without_replacement_per_group(spark, population):
    n_groups, size = 2000, 10
    samples_df = sample_from_shared_population(
        spark.range(n_groups).toDF("group"), spark.range(population), size, "id", seed=1
    )
    samples = defaultdict(list)
    for group, member in samples_df.collect():
        samples[group].append(member)
    assert all(
        len(samples[group]) == len(set(samples[group])) == min(size, population)
        for group in range(n_groups)
    )

    draw_counts = Counter(member for sample in samples.values() for member in sample)
    for member in range(population):
        prob = min(size / population, 1)
        assert abs(draw_counts[member] - n_groups * prob) <= 4.5 * math.sqrt(
            n_groups * prob * (1 - prob)
        )


def test_choice_frequencies_match_weights(spark):
    choice = weighted_choice({"often": 3, "seldom": 1, "never": 0}, 1, "id")
    counts = dict(spark.range(40_000).groupBy(choice).count().collect())
    assert counts == pytest.approx({"often": 30_000, "seldom": 10_000}, abs=400)


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="Weights"):
        weighted_choice(weights, 1, "id")


def test_pairs_are_sampled_uniformly_from_small_and_large_populations(spark):
    for population in (3, 7):
        samples_df = sample_from_shared_population(
            spark.range(4200).toDF("group"), spark.range(population), 2, "id", seed=1
        )
        pair_counts = Counter(
            row[1:]
            for row in samples_df.groupBy("group")
            .agg(F.min("id"), F.max("id"))
            .collect()
        )
        expected = 4200 / math.comb(population, 2)
        assert len(pair_counts) == math.comb(population, 2)
        assert all(
            abs(count - expected) < 4 * math.sqrt(expected)
            for count in pair_counts.values()
        )
