"""Toxicity scoring with a convolutional classifier and per-language decision thresholds.

Scores depend only on the text; the language determines which threshold applies.
The network is overconfident on its training texts, so threshold calibration uses their out-of-fold scores.
"""

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    map_from_entries,
    octet_length,
    sequence,
    struct,
    when,
    xxhash64,
)

from stockloom.llm.arrays import bounded_batches, byte_slices, release_memory
from stockloom.llm.steps import select_id_and_text, store
from stockloom.llm.text_cnn import TextCnn, hash_texts, train
from stockloom.operators.joins import join_dimensions
from stockloom.sources.scratch import create_local_df

MAX_TRAINING_TEXTS = 12_000
MAX_TRAINING_BYTES = 24 << 20
BATCH_BYTES = 2 << 20

CALIBRATION_FOLDS = 2
DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100

# Penalty, in errors, per unit of distance from the default threshold. With few labels, thresholds stay close to it.
THRESHOLD_INERTIA = 10


class Classifier(NamedTuple):
    """A trained ``network`` and the out-of-fold score of each training text, keyed by text hash."""

    network: TextCnn
    unseen_scores: dict[int, float]


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_texts: int = MAX_TRAINING_TEXTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> Classifier:
    """Train on a deterministic sample of the documents that ``labels`` marks as ``toxic`` (1) or not (0).

    The sample is capped at ``max_texts`` distinct, untruncated texts and ``max_bytes`` in total, with each class
    limited to half of each budget. Null labels are ignored, and conflicting labels resolve to toxic. Without labels,
    every text gets the same low score.
    """
    texts = select_id_and_text(documents).withColumn("draw", xxhash64("text"))
    labelled = store(
        texts.select("doc_id", "draw", octet_length("text").alias("bytes"))
        .join(_deduplicate_labels(labels), "doc_id")
        .groupBy("draw")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.max("bytes").alias("bytes"),
            F.max("toxic").alias("toxic"),
        )
    )
    sampled_rows = []
    for toxic in (False, True):
        remaining_bytes = max_bytes // 2
        for row in (
            labelled.where(col("toxic") == toxic).orderBy("draw").take(max_texts // 2)
        ):
            if row["bytes"] <= remaining_bytes:
                remaining_bytes -= row["bytes"]
                sampled_rows.append((row["doc_id"], row["draw"], toxic))

    sample_keys = create_local_df(
        documents.sparkSession, sampled_rows, "doc_id long, draw long, toxic boolean"
    )
    sample = (
        texts.join(broadcast(sample_keys), ["doc_id", "draw"]).distinct().repartition(1)
    )
    trained = sample.mapInArrow(
        _train, "network binary, draws array<long>, scores array<double>"
    ).collect()
    if not trained:
        return Classifier(train([], np.zeros(0)), {})
    network, hashes, scores = trained[0]
    return Classifier(TextCnn.from_bytes(network), dict(zip(hashes, scores)))


def classify(
    documents: DataFrame, labels: DataFrame, model: Classifier | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, full-text ``score``, language ``threshold`` and ``flagged`` status.

    If no ``model`` is given, one is fitted to the labels. Scores at or above the threshold are flagged. A null text is
    scored as an empty string. A null language forms its own group, which holds all rows if there is no ``lang`` column.
    Each input row yields one output row, including duplicates and rows with a null id. Other columns are ignored, and
    empty input yields empty output.
    """
    flagged = _flag_toxic(
        documents, labels, model, struct(col("doc_id").cast("long").alias("doc_id"))
    )
    return flagged.select("row.doc_id", "score", "threshold", "flagged")


def filter_non_toxic(
    documents: DataFrame, labels: DataFrame, model: Classifier | None = None
) -> DataFrame:
    """Return the rows that ``classify`` does not flag, preserving all columns."""
    return (
        _flag_toxic(documents, labels, model, struct("*"))
        .where(~col("flagged"))
        .select("row.*")
    )


def language_thresholds(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``threshold`` for each labelled ``lang`` that minimizes the regularized classification error."""
    step = floor(col("score") * THRESHOLD_STEPS) + 1
    bins = scores.join(_deduplicate_labels(labels), "doc_id").groupBy(
        "lang", step.alias("step")
    )
    # Raising the threshold past a bin removes its false positives and turns its toxic texts into false negatives.
    error_deltas = bins.agg(F.sum(when(col("toxic"), 1).otherwise(-1)).alias("change"))
    deltas_by_step = map_from_entries(collect_list(struct("step", "change")))
    per_language = error_deltas.groupBy("lang").agg(deltas_by_step.alias("at"))
    grid = per_language.withColumn(
        "step", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
    )

    threshold = col("step") / THRESHOLD_STEPS
    errors = F.sum(coalesce(col("at")[col("step")], lit(0))).over(
        Window.partitionBy("lang").orderBy("step")
    )
    cost = errors + THRESHOLD_INERTIA * F.abs(threshold - DEFAULT_THRESHOLD)
    candidates = grid.select(
        "lang", struct(cost.alias("cost"), threshold.alias("threshold")).alias("option")
    )
    return candidates.groupBy("lang").agg(
        F.min("option")["threshold"].alias("threshold")
    )


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train on the bounded sample in a single task, sorted by text hash so that input order has no effect."""
    examples = []
    for batch in bounded_batches(batches, "text", BATCH_BYTES):
        codes, buckets = hash_texts(batch["text"])
        features = (buckets[word_codes] for word_codes in codes.each())
        examples += zip(
            batch["draw"].to_pylist(),
            batch["toxic"].to_pylist(),
            batch["text"],
            features,
        )
    if not examples:
        return
    hashes, labels, texts, features = zip(
        *sorted(examples, key=lambda example: example[0])
    )
    labels = np.array(labels)
    folds = np.array(hashes) % CALIBRATION_FOLDS
    scores = np.zeros(len(hashes))
    for fold in np.unique(folds):
        fold_model = train(
            list(compress(features, folds != fold)), labels[folds != fold]
        )
        scores[folds == fold] = _score_texts(
            fold_model, pa.array(compress(texts, folds == fold), pa.string())
        )
        release_memory()
    yield pa.record_batch(
        {
            "network": [train(list(features), labels).to_bytes()],
            "draws": [hashes],
            "scores": [scores],
        }
    )


def _score_texts(network: TextCnn, texts: pa.Array) -> np.ndarray:
    return np.concatenate(
        [network.score(texts[rows]) for rows in byte_slices(texts, BATCH_BYTES)]
    )


def _flag_toxic(
    documents: DataFrame,
    labels: DataFrame,
    model: Classifier | None,
    passthrough: Column,
) -> DataFrame:
    network, oof_scores = model or fit(documents, labels)
    network_broadcast = documents.sparkSession.sparkContext.broadcast(
        network.to_bytes()
    )

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            _score_texts(TextCnn.from_bytes(network_broadcast.value), texts)
        )

    language = coalesce("lang", lit("")) if "lang" in documents.columns else lit("")
    scores = store(
        documents.select(
            passthrough.alias("row"),
            col("doc_id").cast("long"),
            language.alias("lang"),
            xxhash64(coalesce("text", lit(""))).alias("draw"),
            arrow_udf(score, "double")("text").alias("score"),
        )
    )
    # The out-of-fold scores are safe to broadcast: at most one row per text in the bounded training sample.
    oof_df = broadcast(
        create_local_df(
            documents.sparkSession, list(oof_scores.items()), "draw long, unseen double"
        )
    )
    calibration_scores = scores.join(oof_df, "draw", "left").withColumn(
        "score", coalesce("unseen", "score")
    )
    thresholds = store(language_thresholds(calibration_scores, labels))
    joined = join_dimensions(
        scores, optional={"lang": thresholds}, spread_by="doc_id"
    ).fillna(DEFAULT_THRESHOLD, "threshold")
    return joined.withColumn("flagged", col("score") >= col("threshold"))


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
