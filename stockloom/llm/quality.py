"""Quality filtering with weak supervision: rules vote or abstain, and a label model combines their votes.

No labels are needed. Expectation-maximisation (Dawid and Skene, 1979) estimates each rule's accuracy on good and bad
documents from the agreement between rules. A single noisy rule therefore cannot reject a document on its own.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit, struct, when

from stockloom.llm.quality_signals import text_signals
from stockloom.llm.steps import select_id_and_text, store

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Vote patterns are collected to the driver, and there can be up to 3 ** MAX_RULES of them.
MAX_RULES = 12
MAX_ITERATIONS = 10_000
TOLERANCE = 1e-9

# Accuracy estimates are smoothed towards these priors. PRIOR_WEIGHT is their weight as a fraction of the corpus.
EXPECTED_ACCURACY_ON_GOOD = 0.95
EXPECTED_ACCURACY_ON_BAD = 0.5
PRIOR_WEIGHT = 0.01


class Rule(NamedTuple):
    """A labelling rule defined by SQL predicates on the signals. Abstains if neither holds or the text is too short."""

    name: str
    bad: str
    good: str
    min_words: int = MIN_WORDS

    def vote(self) -> Column:
        abstain_if_short = when(col("n_words") < self.min_words, ABSTAIN)
        return (
            abstain_if_short.when(expr(self.bad), BAD)
            .when(expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols < 0.02 * n_words"),
    Rule(
        "prose_words",
        bad="n_prose_words < 0.6 * n_words",
        good="n_prose_words > 0.85 * n_words",
        min_words=20,
    ),
    Rule(
        "letters",
        bad="n_letterless_words > 0.3 * n_words",
        good="n_letterless_words < 0.1 * n_words",
        min_words=20,
    ),
    Rule(
        "capitals",
        bad="n_upper_words > 0.5 * n_words",
        good="n_upper_words < 0.1 * n_words",
    ),
    Rule(
        "word_length",
        bad="word_chars / n_words NOT BETWEEN 3 AND 10",
        good="word_chars / n_words BETWEEN 4 AND 7",
    ),
    Rule(
        "stop_words",
        bad="n_stop_words < 0.06 * n_words",
        good="n_stop_words > 0.15 * n_words",
        min_words=40,
    ),
    Rule(
        "sentences",
        bad="n_sentence_ends < 0.01 * n_words",
        good="n_sentence_ends > 0.03 * n_words",
        min_words=40,
    ),
    Rule(
        "repeated_lines",
        bad="n_dup_lines > 2 + 0.3 * n_lines",
        good="n_dup_lines = 0 AND n_lines > 2",
    ),
    Rule(
        "repeated_windows",
        bad="n_repeat_words > 0.2 * n_words",
        good="n_repeat_words < 0.05 * n_words",
    ),
    Rule(
        "echoes",
        bad="n_echo_words > 0.3 * n_words",
        good="n_echo_words < 0.05 * n_words",
    ),
)


class LabelModel(NamedTuple):
    """The prior probability that a document is good, and each rule's accuracy on good and bad documents."""

    rules: Sequence[Rule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def weights(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good document and the log-odds weights of each rule's good and bad votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its signals."""
        prior, good_weights, bad_weights = self.weights()
        terms = [
            lit([float(bad_weight), 0.0, float(good_weight)])[rule.vote() - BAD]
            for rule, good_weight, bad_weight in zip(
                self.rules, good_weights, bad_weights
            )
        ]
        return 1 / (1 + exp(-sum(terms, lit(prior))))


def assess_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the signals, ``base_failed``, ``quality_probability`` and ``kept`` for each document.

    Texts with fewer than ten words or over 20% repeated words fail regardless of the votes, as do null and empty
    texts. Each input row produces one output row and one set of votes, even if it is a duplicate or has a null id.
    Other columns are ignored, ``min_probability`` is inclusive, and empty input produces empty output.
    """
    with_signals = select_id_and_text(documents).select(
        "doc_id", text_signals(col("text")).alias("signals")
    )
    signals = store(with_signals.select("doc_id", "signals.*"))
    return _apply_label_model(signals, fit_label_model(signals, rules), min_probability)


def filter_by_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns. Each text is analysed once and never shuffled."""
    with_signals = documents.select(
        struct("*").alias("row"), text_signals(col("text")).alias("signals")
    )
    signals = store(with_signals.select("row", "signals.*"))
    return (
        _apply_label_model(signals, fit_label_model(signals, rules), min_probability)
        .where("kept")
        .select("row.*")
    )


def fit_label_model(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit the label model on all rows. The fit only needs the count of each vote pattern, which Spark aggregates."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can vote.")
    pattern_counts = (
        signals.groupBy(*[rule.vote().alias(rule.name) for rule in rules])
        .count()
        .toArrow()
    )
    matrix = np.stack([column.to_numpy() for column in pattern_counts.columns], axis=1)
    return estimate_accuracies(rules, matrix[:, :-1], matrix[:, -1])


def estimate_accuracies(
    rules: Sequence[Rule], votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Run expectation-maximisation on the distinct vote patterns in ``votes``, weighted by ``counts``.

    Two constraints make the latent classes identifiable: good documents are the majority, and a vote is never
    evidence for the opposite class. Abstentions carry no information, so a document with no bad votes is always
    more likely good than bad.
    """
    voted_good = votes == GOOD
    voted_bad = votes == BAD
    pattern_weights = counts / max(counts.sum(), 1)

    def smoothed_accuracy(
        weights: np.ndarray, is_correct: np.ndarray, expected: float
    ) -> np.ndarray:
        return (weights @ is_correct + PRIOR_WEIGHT * expected) / (
            weights @ (votes != ABSTAIN) + PRIOR_WEIGHT
        )

    posterior = 0.5 ** voted_bad.sum(axis=1)
    for _ in range(MAX_ITERATIONS):
        good_accuracy = smoothed_accuracy(
            pattern_weights * posterior, voted_good, EXPECTED_ACCURACY_ON_GOOD
        )
        bad_accuracy = np.maximum(
            smoothed_accuracy(
                pattern_weights * (1 - posterior), voted_bad, EXPECTED_ACCURACY_ON_BAD
            ),
            1 - good_accuracy,
        )
        good_share = np.clip(
            pattern_weights @ posterior, 0.5 + PRIOR_WEIGHT, 1 - PRIOR_WEIGHT
        )
        model = LabelModel(rules, float(good_share), good_accuracy, bad_accuracy)
        prior, good_weights, bad_weights = model.weights()
        previous = posterior
        posterior = 1 / (
            1 + np.exp(-(prior + voted_good @ good_weights + voted_bad @ bad_weights))
        )
        if np.abs(posterior - previous).max(initial=0) < TOLERANCE:
            break
    return model


def _apply_label_model(
    signals: DataFrame, model: LabelModel, min_probability: float
) -> DataFrame:
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored = signals.withColumns(
        {"base_failed": base_failed, "quality_probability": model.probability()}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality_probability") >= min_probability)
    )
