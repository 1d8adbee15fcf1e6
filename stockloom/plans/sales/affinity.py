"""Market basket analysis: products that are frequently bought together."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count_distinct, crc32, size, xxhash64

from stockloom.functions.numbers import ratio
from stockloom.operators.baskets import find_frequent_pairs
from stockloom.operators.closed_sets import closed_itemsets
from stockloom.operators.itemsets import generate_association_rules, frequent_itemsets
from stockloom.operators.joins import join_dimensions
from stockloom.operators.rule_trials import evaluate_rules
from stockloom.sources.scratch import materialize
from stockloom.sources.warehouse import open_tables


def basket_pairs(spark: SparkSession, data_dir: str, min_baskets: int = 3) -> DataFrame:
    """Return support, confidence and lift for product pairs that occur in at least ``min_baskets`` orders."""
    basket_items = _read_basket_items(spark, data_dir)
    # Prune infrequent items before pairing: a pair cannot occur in more baskets than either of its items.
    item_counts = materialize(
        basket_items.groupBy("item").count().where(col("count") >= min_baskets)
    )
    frequent_items = join_dimensions(
        basket_items, required={"item": item_counts.select("item")}, spread_by="basket"
    )
    pairs = materialize(find_frequent_pairs(frequent_items, min_baskets))
    count_lookups = {
        f"item_{side}": item_counts.toDF(f"item_{side}", f"baskets_{side}")
        for side in "ab"
    }
    pairs = join_dimensions(
        pairs.withColumn("pair", xxhash64(*count_lookups)),
        required=count_lookups,
        spread_by="pair",
    )

    total_baskets = basket_items.agg(count_distinct("basket")).scalar()
    confidence_a_to_b = ratio("pair_count", "baskets_a")
    return pairs.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        "pair_count",
        ratio("pair_count", total_baskets).alias("support"),
        confidence_a_to_b.alias("confidence_a_to_b"),
        ratio("pair_count", "baskets_b").alias("confidence_b_to_a"),
        ratio(confidence_a_to_b, ratio("baskets_b", total_baskets)).alias("lift"),
    )


def basket_rules(
    spark: SparkSession, data_dir: str, min_baskets: int = 3, max_size: float = math.inf
) -> DataFrame:
    """Return single-consequent association rules for itemsets that occur in at least ``min_baskets`` orders.

    Rules with a single antecedent match ``basket_pairs``. Three identical orders of thirty products already produce
    a billion itemsets, so if bulk orders recur, raise ``min_baskets``, set ``max_size`` or use ``product_bundles``.
    """
    basket_items = _read_basket_items(spark, data_dir)
    itemsets = frequent_itemsets(basket_items, min_baskets, max_size)
    return generate_association_rules(
        itemsets, basket_items.select("basket").distinct().count()
    )


def basket_rule_trials(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 3,
    max_size: float = math.inf,
    holdout_percent: int = 50,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Mine association rules on a training split of the orders and test their significance on the holdout split.

    Orders are split by a checksum of their id. The ``basket_rules`` columns describe the training orders and the
    ``evaluate_rules`` columns describe the holdout. The expected share of false positives among the confirmed rules
    is at most about ``false_discovery_rate``.
    """
    if not 0 < holdout_percent < 100:
        raise ValueError("Both mining and the trial need some of the orders.")
    basket_items = _read_basket_items(spark, data_dir)
    is_holdout = crc32("basket") % 100 < holdout_percent
    train_items = basket_items.where(~is_holdout)
    itemsets = frequent_itemsets(train_items, min_baskets, max_size)
    rules = generate_association_rules(
        itemsets, train_items.select("basket").distinct().count()
    )
    return evaluate_rules(rules, basket_items.where(is_holdout), false_discovery_rate)


def product_bundles(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Return closed itemsets of two or more products that occur in at least ``min_baskets`` orders.

    A subset of a bundle is listed only if it occurs in more orders, so a recurring bulk order of any size is one row.
    """
    basket_items = _read_basket_items(spark, data_dir)
    bundles = closed_itemsets(basket_items, min_baskets).where(size("items") > 1)
    return bundles.select(
        array_join("items", ",").alias("product_ids"),
        size("items").alias("bundle_size"),
        col("count").alias("basket_count"),
        ratio("count", basket_items.agg(count_distinct("basket")).scalar()).alias(
            "support"
        ),
    )


def _read_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = (
        open_tables(spark, data_dir).read("fact_sales").select("order_id", "product_id")
    )
    return materialize(lines.dropna().toDF("basket", "item").distinct())
