import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stockloom.llm import queries, text_cnn, toxicity
from stockloom.llm.arrays import Lists
from stockloom.sources.scratch import create_local_df
from tests.llm.corpus import EDGE_DOCUMENTS, create_documents_df, generate_text
from tests.support import read_table

LABEL_SCHEMA = "doc_id long, toxic int"

# Made-up insults for the tests.
INSULTS = ["grumblewort", "snarfhead", "blightbag"]


def insulting(seed: int) -> str:
    return f"{generate_text(seed, 20)} {INSULTS[seed % 3]} {generate_text(-seed, 20)} {INSULTS[seed % 2].upper()}!"


def hash_texts(texts: list[str]) -> list[np.ndarray]:
    codes, buckets = text_cnn.hash_texts(pa.array(texts))
    return [buckets[word_codes] for word_codes in codes.each()]


@pytest.fixture(scope="module")
def classifier(spark):
    documents_df = create_documents_df(
        spark,
        [(n, insulting(n) if n % 5 == 0 else generate_text(n, 42)) for n in range(300)],
    )
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return toxicity.fit(documents_df, create_local_df(spark, labels, LABEL_SCHEMA))


@pytest.fixture(scope="module")
def model(classifier):
    return classifier.network


def reference_score(model: text_cnn.TextCnn, text: str) -> float:
    """Score a text with a naive CNN forward pass that loops over each filter and window."""
    embedding_by_bucket = dict(zip(model.buckets.tolist(), model.embeddings))
    pad_embedding = model.embeddings[-1]
    padding = [pad_embedding] * (text_cnn.SPAN - 1)
    vectors = (
        padding
        + [
            sum(embedding_by_bucket.get(bucket, pad_embedding) for bucket in word)
            for word in hash_texts([text])[0].tolist()
        ]
        + padding
    )
    windows = [
        vectors[start : start + text_cnn.SPAN]
        for start in range(len(vectors) - len(padding))
    ]
    logit = model.bias[0]
    for kernel_index, kernel in enumerate(model.kernels):
        responses = [(kernel * window).sum() for window in windows]
        for weight in model.weights[:, kernel_index]:
            peak = max(responses, default=-np.inf)
            logit += weight * max(peak + model.kernel_bias[kernel_index], 0)
            responses = [
                response
                for response in responses
                if response < peak - text_cnn.PEAK_GAP
            ]
    return 1 / (1 + np.exp(-logit))


def test_scores_match_reference_implementation(model):
    texts = [
        "",
        "one",
        INSULTS[0],
        *map(insulting, range(600, 605)),
        *[generate_text(seed, 60) for seed in range(5)],
    ]
    assert model.score(pa.array(texts)) == pytest.approx(
        [reference_score(model, text) for text in texts], abs=1e-4
    )


def test_thresholds_use_out_of_fold_scores_for_training_texts(spark, classifier):
    documents_df = create_documents_df(
        spark,
        [
            (n, insulting(n) if n % 5 == 0 else generate_text(n, 42), "en")
            for n in range(300)
        ],
    )
    hash_by_text = dict(documents_df.selectExpr("text", "xxhash64(text)").collect())
    out_of_fold_scores = np.array(
        [classifier.unseen_scores[text_hash] for text_hash in hash_by_text.values()]
    )
    in_sample_scores = classifier.network.score(pa.array(list(hash_by_text)))
    assert (out_of_fold_scores != in_sample_scores).all() and np.mean(
        (out_of_fold_scores > 0.5) == (in_sample_scores > 0.5)
    ) > 0.95

    low_scores = {
        text_hash: 0.305 if score > 0.5 else 0.05
        for text_hash, score in zip(hash_by_text.values(), in_sample_scores)
    }
    labels_df = create_local_df(
        spark, [(n, int(n % 5 == 0)) for n in range(300)], LABEL_SCHEMA
    )
    classified_df = toxicity.classify(
        documents_df, labels_df, classifier._replace(unseen_scores=low_scores)
    )
    assert {row.threshold for row in classified_df.collect()} == {0.3}


def test_classifies_unseen_texts_regardless_of_insult_position(model):
    long_text = generate_text(1, 50_000)
    assert (
        model.score(
            pa.array(
                [insulting(n) for n in range(500, 530)]
                + [f"{long_text} {insulting(3)}"]
            )
        ).min()
        > 0.5
    )
    assert (
        model.score(
            pa.array(
                [generate_text(n, 42) for n in range(500, 530)] + [long_text, "", None]
            )
        ).max()
        < 0.5
    )


def test_pooling_sums_distinct_peaks_and_ignores_repeats():
    hashed_words = hash_texts(INSULTS)
    buckets = np.array([word[0, 0] for word in hashed_words])
    embeddings = np.float32([[1.0], [0.9], [0.8], [0]])
    kernels = np.eye(text_cnn.SPAN, 1, dtype=np.float32)[None]
    weights = np.ones((text_cnn.PEAKS, 1))
    model = text_cnn.TextCnn(
        buckets, embeddings, kernels, np.zeros(1), weights, np.zeros(1)
    )
    scores = model.score(
        pa.array(["", INSULTS[0], f"{INSULTS[0]} " * 9, " and ".join(INSULTS)])
    )
    assert np.log(scores / (1 - scores)) == pytest.approx([0, 1, 1, 2.7])


def test_model_serialization_preserves_scores(model):
    texts = pa.array([insulting(1), generate_text(2, 30)])
    assert (
        text_cnn.TextCnn.from_bytes(model.to_bytes()).score(texts).tolist()
        == model.score(texts).tolist()
    )


def test_scores_are_independent_of_batching_and_step_boundaries(model, monkeypatch):
    texts = [INSULTS[0], "", "one", insulting(1), None, generate_text(2, 9)]
    unbatched_scores = [model.score(pa.array([text], pa.string()))[0] for text in texts]
    monkeypatch.setattr(text_cnn, "WINDOWS_PER_STEP", 5)
    assert np.allclose(model.score(pa.array(texts)), unbatched_scores, atol=1e-6)


def test_gradients_match_finite_differences(model):
    model = text_cnn.TextCnn(
        model.buckets,
        *[param / np.float64(3) for param in list(vars(model).values())[1:]],
    )
    hashed_texts = hash_texts([insulting(1), generate_text(2, 30), ""])
    labels = np.array([0, 1, 1])
    embedding_indices = Lists.of_sizes(
        [len(text) for text in hashed_texts],
        model.rows_of(np.concatenate(hashed_texts)),
    )
    dense_grads, sparse_indices, sparse_grads = text_cnn.gradients(
        model, embedding_indices, labels
    )
    embedding_grads = np.zeros_like(model.embeddings)
    np.add.at(embedding_grads, sparse_indices, sparse_grads)
    embedding_grads[-1] = 0

    def compute_loss() -> float:
        scores = model.score(pa.array([insulting(1), generate_text(2, 30), ""]))
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    params = [
        model.kernels,
        model.kernel_bias,
        model.weights,
        model.bias,
        model.embeddings,
    ]
    for param, grad in zip(params, [*dense_grads, embedding_grads]):
        max_grad_index = np.abs(grad).argmax()
        base_loss = compute_loss()
        param.flat[max_grad_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            grad.flat[max_grad_index], rel=1e-3
        )
        param.flat[max_grad_index] -= 1e-7


def test_thresholds_are_tuned_per_language(spark):
    cases = [
        ("en", 0.1, 0),
        ("en", 0.9, 1),
        ("de", 0.705, 0),
        ("de", 0.95, 1),
        ("fr", 0.05, 0),
        ("fr", 0.305, 1),
    ] * 20
    cases.append(("es", 0.9, 0))
    score_rows = [(n, *case[:2]) for n, case in enumerate(cases)]
    scores_df = create_local_df(
        spark, score_rows, "doc_id long, lang string, score double"
    )
    labels_df = create_local_df(
        spark, [(n, case[2]) for n, case in enumerate(cases)], LABEL_SCHEMA
    )
    assert dict(toxicity.language_thresholds(scores_df, labels_df).collect()) == {
        "en": 0.5,
        "de": 0.71,
        "fr": 0.3,
        "es": 0.5,
    }


def test_edge_case_rows_are_scored_and_only_toxic_rows_dropped(spark, classifier):
    rows = [*EDGE_DOCUMENTS, (50, insulting(1), "en"), (None, insulting(2), "xx")]
    documents_df = create_documents_df(spark, rows)
    labels_df = create_local_df(
        spark, [(10, 0), (10, 0), (50, 1), (4, None)], LABEL_SCHEMA
    )
    scores = toxicity.classify(documents_df, labels_df, classifier).collect()
    assert Counter(row.doc_id for row in scores) == Counter(row[0] for row in rows)
    assert all(0 <= row.score <= 1 for row in scores)
    non_toxic_df = toxicity.filter_non_toxic(documents_df, labels_df, classifier)
    assert Counter(non_toxic_df.collect()) == Counter(
        create_documents_df(spark, EDGE_DOCUMENTS).collect()
    )


def test_language_column_is_optional(spark, classifier):
    documents_df = create_documents_df(
        spark, [(1, insulting(1)), (2, generate_text(2, 42))]
    ).drop("lang")
    non_toxic_df = toxicity.filter_non_toxic(
        documents_df, create_local_df(spark, [], LABEL_SCHEMA), classifier
    )
    assert [row.doc_id for row in non_toxic_df.collect()] == [2]


def test_nothing_is_flagged_without_labels(spark, odd_documents, no_documents):
    labels_df = create_local_df(spark, [], LABEL_SCHEMA)
    assert [
        row.flagged for row in toxicity.classify(odd_documents, labels_df).collect()
    ] == [False] * len(EDGE_DOCUMENTS)
    assert toxicity.classify(no_documents, labels_df).collect() == []


def test_held_out_accuracy_and_recall_are_high(spark, generated_dir):
    scores = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, generated_dir).collect()
    }
    assert len(scores) == len(read_table(generated_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores.values()
    )
    assert all(row.predicted == (row.score >= 0.5) for row in scores.values())
    held_out_labels = [
        label
        for label in read_table(generated_dir, "labels")
        if scores[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                scores[label["doc_id"]].predicted == label["toxic"]
                for label in held_out_labels
            ]
        )
        > 0.95
    )
    assert (
        np.mean(
            [
                scores[label["doc_id"]].predicted
                for label in held_out_labels
                if label["toxic"]
            ]
        )
        > 0.8
    )
