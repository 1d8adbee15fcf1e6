"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the table directory. Every stage except the last
preserves its input columns, whatever their names, and all stages handle nulls, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stockloom.llm import jaccard, packing, pii, quality, toxicity
from stockloom.llm.queries import get_surrogate_secret, training_labels
from stockloom.llm.steps import WRITE_OPTIONS
from stockloom.sources.scratch import scratch_path, step_scratch
from stockloom.sources.warehouse import open_tables


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or have null or empty text. Duplicate rows get the same result."""
    return quality.filter_by_quality(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below their language's toxicity threshold. Null text is scored as an empty string.

    The classifier is trained on all labelled documents in ``sf_dir``, including those dropped by earlier stages.
    """
    labels = training_labels(spark, sf_dir)
    return toxicity.filter_non_toxic(
        docs, labels, toxicity.fit(open_tables(spark, sf_dir).read("documents"), labels)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group. Documents with no words are always kept."""
    return jaccard.deduplicate_by_similarity(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` if present. All rows are kept and null text stays null."""
    masked_df = pii.pseudonymize(docs, get_surrogate_secret(spark))
    return (
        masked_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids and sequence position. Null text yields only the EOS id."""
    return packing.explode_pieces(packing.pack(docs))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is materialised in the shared checkpoint directory."""
    docs = open_tables(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        output_path = scratch_path(spark, name)
        with step_scratch(spark):
            stage(spark, docs, sf_dir).write.options(**WRITE_OPTIONS).parquet(
                output_path
            )
        docs = spark.read.parquet(output_path)
    return docs
