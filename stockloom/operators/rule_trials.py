"""Holdout evaluation of association rules (Webb, 2007).

Mining searches so many itemsets that many reach minimum support by chance, and those have the highest lifts.
Holdout baskets measure each rule without that selection bias, and only the evaluated rules count as hypothesis tests.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, explode, lit, sort_array, split

from stockloom.functions.numbers import ratio
from stockloom.operators.containment import count_itemset_support
from stockloom.operators.joins import join_dimensions
from stockloom.operators.significance import compute_fdr_threshold, with_fisher_test
from stockloom.sources.scratch import materialize


def evaluate_rules(
    rules_df: DataFrame, holdout_df: DataFrame, fdr: float = 0.05
) -> DataFrame:
    """Add holdout metrics to rules from ``generate_association_rules``, given distinct (``basket``, ``item``) rows.

    ``trial_baskets`` counts baskets containing the antecedent and ``trial_hits`` those also containing the consequent,
    giving ``trial_confidence`` and ``trial_lift``. ``is_confirmed`` is true if the independence test's ``p_value`` is
    significant at false discovery rate ``fdr``. Rules whose antecedent never occurs get null ratios and a p-value of 1.
    """
    antecedent = split("antecedent", ",").cast("array<long>")
    consequent = array("consequent")
    itemset_exprs = {
        "trial_hits": sort_array(concat(antecedent, consequent)),
        "trial_baskets": antecedent,
        "trial_consequents": consequent,
    }
    keyed_df = materialize(
        rules_df.withColumns(
            {f"_{name}": items for name, items in itemset_exprs.items()}
        )
    )
    itemsets_df = keyed_df.select(
        explode(array(*[f"_{name}" for name in itemset_exprs])).alias("items")
    )
    support_df = materialize(count_itemset_support(itemsets_df, holdout_df))
    lookups = {f"_{name}": support_df.toDF(f"_{name}", name) for name in itemset_exprs}
    rule_counts_df = materialize(
        join_dimensions(keyed_df, required=lookups, spread_by="_trial_hits")
    )

    basket_count = holdout_df.select("basket").distinct().count()
    tested_df = with_fisher_test(
        rule_counts_df, *itemset_exprs, basket_count, spread_by="_trial_hits"
    )
    confidence = ratio("trial_hits", "trial_baskets")
    return tested_df.select(
        *[*rules_df.columns, "trial_baskets", "trial_hits"],
        confidence.alias("trial_confidence"),
        ratio(confidence, ratio("trial_consequents", lit(basket_count))).alias(
            "trial_lift"
        ),
        "p_value",
        (col("p_value") <= compute_fdr_threshold(tested_df, fdr)).alias("is_confirmed"),
    )
