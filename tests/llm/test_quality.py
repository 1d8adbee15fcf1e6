import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stockloom.llm import quality, queries
from stockloom.llm.quality_signals import count_signals
from stockloom.sources.scratch import create_local_df
from tests.llm.corpus import EDGE_DOCUMENTS, create_documents_df, generate_text
from tests.support import read_table

BASE_SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def base_signals(text: str | None) -> tuple[int, ...]:
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a a a ", "b\n", "é#", "\r\n", " ", "\x0b"])
        ).map("".join)
    )
)
def test_signals_match_reference_implementation(texts):
    actual = count_signals(pa.array(texts, pa.string())).to_pylist()
    assert [tuple(row[name] for name in BASE_SIGNALS) for row in actual] == list(
        map(base_signals, texts)
    )


def test_estimates_rule_accuracies_from_unlabeled_votes():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.7, 0.97])
    accuracy_on_bad = np.array([0.9, 0.8, 0.85, 0.6, 0.7])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((200_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, quality.GOOD, quality.BAD) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = quality.estimate_accuracies(
        quality.RULES[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert abs(model.good_share - 0.7) < 0.02
    assert np.allclose(
        [model.accuracy_on_good, model.accuracy_on_bad],
        [accuracy_on_good, accuracy_on_bad],
        atol=0.04,
    )


def test_posterior_matches_bayes_rule(spark):
    rules = [
        quality.Rule(name, bad=f"{name} < 0", good=f"{name} > 0") for name in "abc"
    ]
    model = quality.LabelModel(
        rules, 0.8, np.array([0.99, 0.9, 0.7]), np.array([0.6, 0.8, 0.95])
    )
    vote_patterns = list(
        product([quality.BAD, quality.ABSTAIN, quality.GOOD], repeat=3)
    )
    signals_df = create_local_df(
        spark,
        [(*votes, 50) for votes in vote_patterns],
        "a int, b int, c int, n_words int",
    )
    for *votes, posterior in signals_df.select(*"abc", model.probability()).collect():
        joint_good = model.good_share
        joint_bad = 1 - model.good_share
        for vote, accuracy_on_good, accuracy_on_bad in zip(
            votes, model.accuracy_on_good, model.accuracy_on_bad
        ):
            if vote != quality.ABSTAIN:
                joint_good *= (
                    accuracy_on_good if vote == quality.GOOD else 1 - accuracy_on_good
                )
                joint_bad *= (
                    accuracy_on_bad if vote == quality.BAD else 1 - accuracy_on_bad
                )
        assert np.isclose(posterior, joint_good / (joint_good + joint_bad))


def test_filter_drops_low_quality_documents_but_tolerates_one_failed_rule(spark):
    clean = [generate_text(seed, 150) for seed in range(80)]
    unpunctuated = [
        generate_text(seed, 150).replace(".", "") for seed in range(100, 110)
    ]
    low_quality = [
        " | ".join(generate_text(seed, 150).split()[::4]) for seed in range(200, 210)
    ]
    low_quality += [
        generate_text(seed, 150).upper().replace(" ", "### ")
        for seed in range(300, 310)
    ]
    documents_df = create_documents_df(
        spark, enumerate(clean + unpunctuated + low_quality)
    )
    assert sorted(
        row.text for row in quality.filter_by_quality(documents_df).collect()
    ) == sorted(clean + unpunctuated)


def test_filter_keeps_all_documents_in_clean_corpus(spark):
    documents_df = create_documents_df(
        spark, [(seed, generate_text(seed, 12 + 5 * seed)) for seed in range(60)]
    )
    assert quality.filter_by_quality(documents_df).count() == 60


def test_edge_case_rows_are_assessed_and_columns_preserved(odd_documents):
    assessments = quality.assess_quality(odd_documents).collect()
    assert Counter(
        (row.doc_id, *[row[name] for name in BASE_SIGNALS]) for row in assessments
    ) == Counter((doc_id, *base_signals(text)) for doc_id, text in EDGE_DOCUMENTS)
    assert not any(row.kept for row in assessments if row.n_words < 10)
    filtered_rows = quality.filter_by_quality(odd_documents).collect()
    assert Counter(row.doc_id for row in filtered_rows) == Counter(
        row.doc_id for row in assessments if row.kept
    )
    assert set(filtered_rows) <= set(odd_documents.collect()) and {8, 10, None} <= {
        row.doc_id for row in filtered_rows
    }


def test_empty_input_returns_no_assessments(no_documents):
    assert quality.assess_quality(no_documents).collect() == []


def test_assessments_match_held_out_labels(spark, generated_dir):
    assessments = {
        row.doc_id: row
        for row in queries.quality_scores(spark, generated_dir).collect()
    }
    for document in read_table(generated_dir, "documents"):
        n_words, *_, n_repeat_words = signals = base_signals(document["text"])
        assert assessments[document["doc_id"]][1:7] == (
            *signals,
            n_words < 10 or 100 * n_repeat_words > 20 * n_words,
        )
    eval_labels = [
        label
        for label in read_table(generated_dir, "labels")
        if not assessments[label["doc_id"]].base_failed
    ]
    assert (
        np.mean(
            [
                assessments[label["doc_id"]].kept == label["quality"]
                for label in eval_labels
            ]
        )
        > 0.99
    )
