"""TF-IDF weights over a vocabulary of the most frequent terms."""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    count_if,
    create_map,
    desc,
    explode,
    get,
    inline,
    lit,
    lower,
    regexp_extract_all,
    split,
    unwrap_udt,
)

from stockloom.session import run_in_parallel

# A term is a run of two or more letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary terms and their inverse document frequencies (``rarities``)."""

    terms: Sequence[str]
    rarities: Sequence[float]


def fit_vocabulary(
    documents: DataFrame, text_col: str, vocab_size: int, stop_words: Collection[str]
) -> Vocabulary:
    """Return the ``vocab_size`` most frequent terms with their smoothed IDF, breaking ties by code point."""
    # Exploding both the full and the deduplicated term list yields term and document frequencies from one
    # map-side aggregation, which avoids a per-document shuffle.
    term_lists = create_map(lit(False), "terms", lit(True), array_distinct("terms"))
    term_counts = (
        documents.select(_terms(text_col).alias("terms"))
        .select(explode(term_lists).alias("once", "listed"))
        .select("once", explode("listed").alias("term"))
        .where(~col("term").isin(list(stop_words)))
        .groupBy("term")
        .agg(
            count_if(~col("once")).alias("occurrences"),
            count_if("once").alias("documents"),
        )
        .orderBy(desc("occurrences"), "term")
    )
    actions = {
        "commonest": partial(term_counts.take, vocab_size),
        "total": documents.count,
    }
    top_terms, num_documents = run_in_parallel(documents.sparkSession, actions).values()
    idf = [math.log((1 + num_documents) / (1 + row.documents)) + 1 for row in top_terms]
    return Vocabulary([row.term for row in top_terms], idf)


def with_tfidf(
    documents: DataFrame, text_col: str, vocabulary: Vocabulary
) -> DataFrame:
    """Replace ``text_col`` with arrays of ``term_ids``, ``counts`` and L2-normalised ``weights``, without a shuffle."""
    # MLlib requires at least one term. The empty string is a safe placeholder because it never matches.
    terms, idf = (
        (vocabulary.terms, vocabulary.rarities) if vocabulary.terms else ([""], [1.0])
    )
    stages = (
        CountVectorizerModel.from_vocabulary(
            list(terms), inputCol="_terms", outputCol="counts"
        ),
        ElementwiseProduct(
            scalingVec=Vectors.dense(idf), inputCol="counts", outputCol="_raw"
        ),
        Normalizer(inputCol="_raw", outputCol="weights"),
    )
    features = documents.withColumn("_terms", _terms(text_col))
    for stage in stages:
        features = stage.transform(features)
    counts = unwrap_udt("counts")
    weights = unwrap_udt("weights")
    array_cols = {
        "term_ids": counts["indices"],
        "counts": counts["values"],
        "weights": weights["values"],
    }
    return features.withColumns(array_cols).drop(text_col, "_terms", "_raw")


def compute_term_weights(
    documents: DataFrame, key_col: str, text_col: str, vocabulary: Vocabulary
) -> DataFrame:
    """Return TF-IDF weights in long format, with one row per document and vocabulary ``term`` it contains."""
    terms = split(lit(" ".join(vocabulary.terms)), " ")
    return (
        with_tfidf(documents, text_col, vocabulary)
        .select(
            key_col,
            inline(arrays_zip("term_ids", "counts", "weights")).alias(
                "id", "term_count", "weight"
            ),
        )
        .select(
            key_col,
            get(terms, "id").alias("term"),
            col("term_count").cast("long"),
            "weight",
        )
    )


def _terms(text_col: str) -> Column:
    return regexp_extract_all(lower(coalesce(text_col, lit(""))), lit(TERM_PATTERN), 0)
