"""Run each corpus operator with production settings on a directory of tables. Large outputs are returned as digests."""

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    floor,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from stockloom.llm import (
    alignment,
    bpe,
    chat,
    infilling,
    jaccard,
    minhash,
    nearest,
    packing,
    pii,
    quality,
    token_files,
    toxicity,
    warc,
)
from stockloom.llm.warc_records import read_records
from stockloom.sources.scratch import scratch_path
from stockloom.sources.warehouse import open_tables

logger = logging.getLogger(__name__)

# Spark config key for the secret used to generate surrogates. The default is public, so use it only for testing.
SECRET_SETTING = "spark.stockloom.pii.secret"
TRIAL_SECRET = "stockloom-trial"

FOLDS = 5
QUERY_STRIDE = 20
NEIGHBOURS = 20
QUANTISATION_STEPS = 64


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    encoded = bpe.encode(_documents(spark, data_dir)).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), " "), 256),
        }
    )
    return (
        bpe.decode(encoded).withColumn("decoded_sha256", sha2("text", 256)).drop("text")
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format and re-parse each conversation, returning digests of its turns and of the text the loss mask selects."""
    transcript = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    texts = {"turns": array_join(transcript, ""), "loss": col("loss")}
    # Hash single-window conversations before aggregating, so only multi-window conversations shuffle their text.
    is_single_window = (col("first_turn") == 1) & col("is_last")
    parts = [
        when(is_single_window, sha2(text, 256)).otherwise(text).alias(name)
        for name, text in texts.items()
    ]
    windows = sort_array(collect_list(struct("first_turn", *parts)))

    def aggregate_digest(name: str) -> Column:
        joined = array_join(windows[name], "")
        return (
            when(count("*") == 1, joined)
            .otherwise(sha2(joined, 256))
            .alias(f"{name}_sha256")
        )

    return (
        chat.parse_turns(chat.format_windows(conversations))
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            aggregate_digest("turns"),
            F.sum(length("loss")).alias("loss_chars"),
            aggregate_digest("loss"),
            F.sum("formatted_chars").alias("formatted_chars"),
            count("*").alias("n_windows"),
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, returning each piece's position and token id checksum."""
    return packing.explode_pieces(packing.pack(_documents(spark, data_dir))).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A fifth of the ids is held out of both training and calibration."""
    return toxicity.classify(
        _documents(spark, data_dir), training_labels(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality signals and mark it as kept or rejected from the weighted rule votes."""
    base_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return quality.assess_quality(_documents(spark, data_dir)).select(
        *base_columns, "kept", "quality_probability"
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through encoded token files, returning each one's location and token id checksum."""
    output_dir = scratch_path(spark, "tokens")
    token_files.write_tokens(_documents(spark, data_dir), output_dir)
    return (
        token_files.read_tokens(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with surrogates, returning each document's text and its number of replacements."""
    return pii.pseudonymize(
        _documents(spark, data_dir).select("doc_id", "text"),
        get_surrogate_secret(spark),
        "n_replaced",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC files, returning each page's payload digest and revisit target."""
    output_dir = scratch_path(spark, "archives")
    warc.write_warc_files(open_tables(spark, data_dir).read("pages"), output_dir)
    return warc.assemble_captures(
        read_records(spark, output_dir), keep_payloads=False
    ).select(
        warc.get_metadata_field(col("metadata"), "page-id")
        .cast("long")
        .alias("page_id"),
        coalesce("original.response.payload_bytes", "response.payload_bytes").alias(
            "payload_bytes"
        ),
        coalesce("original.response.payload_sha1", "response.payload_sha1").alias(
            "payload_digest"
        ),
        "response.record_type",
        warc.get_metadata_field(col("original.metadata"), "page-id")
        .cast("long")
        .alias("refers_to"),
        size("requests").alias("n_requests"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity of four-word shingles, returning shingle counts and components."""
    documents = _documents(spark, data_dir)
    return jaccard.cluster_by_similarity(
        documents, shingle_words=4, min_similarity=0.85, count_links=False
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th vector by quantised inner product, excluding self-matches."""

    def quantise(component: Column) -> Column:
        return when(
            F.abs(component) < math.inf,
            floor(component.cast("double") * QUANTISATION_STEPS),
        )

    vectors = open_tables(spark, data_dir).read("embeddings")
    vectors = vectors.withColumn("embedding", transform("embedding", quantise))
    return nearest.top_k(
        vectors.where(col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build line-level fill-in-the-middle examples, returning split points and digests of output and restored text."""
    examples = infilling.fill_in_middle(_documents(spark, data_dir))
    restored = infilling.restore_text(col("output"), col("form"))
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restored, 256),
    }
    return examples.withColumns(digests).drop("output")


def sketched_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity of three-word shingles, marking one per component as kept."""
    return minhash.near_duplicates(
        _documents(spark, data_dir), shingle_words=3, min_similarity=0.85
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document, returning counts, link frequency scores and a digest of the groups."""
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned = (
        alignment.align(_documents(spark, data_dir))
        .withColumn("groups_sha256", digest)
        .drop("groups")
    )
    count_columns = ["n_a", "n_b", "n_groups", "n_links"]
    return alignment.score_links(aligned).select(
        "doc_id", *count_columns, "n_best", "count_sum", "groups_sha256"
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).read("labels").where(~_is_held_out())


def get_surrogate_secret(spark: SparkSession) -> str:
    if (secret := spark.conf.get(SECRET_SETTING, TRIAL_SECRET)) == TRIAL_SECRET:
        logger.warning(
            "%s is not set, so the surrogates use a public key and can be traced back.",
            SECRET_SETTING,
        )
    return secret


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).read("documents")


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))
