"""Token alignment and id co-occurrence counts between two tokenizers, for cross-tokenizer distillation.

A text is split into groups at the byte offsets where both tokenizers end a token, and every A token is linked to every
B token in its group. Tasks process batches of documents with Arrow kernels and Acero joins; Spark merges their counts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    try_validate_utf8,
)

from stockloom.llm.arrays import bounded_batches, prefix_sums
from stockloom.llm.steps import struct_excluding, select_id_and_text, store
from stockloom.llm.tokenizer_pair import TokenizerPair, read_tokenizer_pair

# Bytes of text per batch (distinct words are encoded together) and per slice (tokens are joined together).
BATCH_BYTES = 16 << 20
SLICE_BYTES = 1 << 18

# Longer groups are pre-aggregated by id before the join, so a long run of one character stays cheap.
SHORT_GROUP_TOKENS = 16

MAX_COMMON_PAIRS = 1 << 19

_SCHEMA = """doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string,
    links struct<a_ids: array<int>, b_ids: array<int>, times: array<long>>"""
_PAIR = ["a_id", "b_id"]


def align(
    documents: DataFrame, a_path: str | None = None, b_path: str | None = None
) -> DataFrame:
    """Align each document's tokens across tokenizers A and B.

    Returns ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``groups`` and ``links``.
    A is a byte-level BPE and B a SentencePiece model. Both see one space prepended to the whole text, however long.
    ``groups`` lists the ids in order, e.g. ``a1,a2|b1;a3|b2,b3``. ``links`` holds three parallel arrays: the ``a_ids``
    and ``b_ids`` of the distinct linked pairs in ascending order, and each pair's link count in ``times``.

    A text has no tokens if it is null or empty, or if either tokenizer cannot encode it losslessly. Each input row
    produces one output row, including duplicates and null ids. Other columns are ignored; empty input returns no rows.
    """
    tokenizer_files = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer_pair(a_path, b_path)
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = TokenizerPair(*tokenizer_files.value)
        a_sizes = pc.binary_length(tokenizers.a_bytes)
        b_sizes = pc.binary_length(tokenizers.b_bytes)
        for batch in bounded_batches(batches, "text", BATCH_BYTES):
            for rows, a_ids, b_ids in tokenizers.encode(batch["text"], SLICE_BYTES):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        **align_ids(a_ids, a_sizes, b_ids, b_sizes),
                    }
                )

    valid_text = coalesce(try_validate_utf8("text"), lit(""))
    return (
        select_id_and_text(documents)
        .withColumn("text", valid_text)
        .mapInArrow(align_batches, _SCHEMA)
    )


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Count the documents that link each (``a_id``, ``b_id``) pair, as ``n_documents``.

    ``is_best`` flags the pairs with the highest count for their ``a_id``, including ties. Duplicate rows each count.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.table([pc.list_flatten(ids) for ids in batch.columns], _PAIR)
            yield from pairs.group_by(_PAIR, use_threads=False).aggregate(
                [([], "count_all")]
            ).to_batches()

    partial = aligned.select("links.a_ids", "links.b_ids").mapInArrow(
        count_pairs, "a_id int, b_id int, count_all long"
    )
    counts = store(partial.groupBy(*_PAIR).agg(F.sum("count_all").alias("n_documents")))
    # Safe to broadcast: at most one row per id in A's vocabulary.
    max_counts = broadcast(
        counts.groupBy("a_id").agg(F.max("n_documents").alias("highest"))
    )
    is_best = (col("n_documents") == col("highest")).alias("is_best")
    return counts.join(max_counts, "a_id").select(*_PAIR, "n_documents", is_best)


def vocabulary_map(aligned: DataFrame) -> DataFrame:
    """Build the sparse matrix that projects probabilities or embeddings from one vocabulary to the other.

    Extends ``pair_counts`` with ``b_given_a`` and ``a_given_b``, the counts normalized per A id and per B id.
    ``is_mutual`` is true if the pair has the highest count for both ids, including ties. Unlinked ids are omitted, and
    empty input returns no rows. An id has at most one row per id of the other vocabulary, regardless of corpus size.
    """
    count = col("n_documents")
    a_window = Window.partitionBy("a_id")
    b_window = Window.partitionBy("b_id")
    return pair_counts(aligned).withColumns(
        {
            "b_given_a": count / F.sum(count).over(a_window),
            "a_given_b": count / F.sum(count).over(b_window),
            "is_mutual": col("is_best") & (count == F.max(count).over(b_window)),
        }
    )


def score_links(
    aligned: DataFrame, max_common_pairs: int = MAX_COMMON_PAIRS
) -> DataFrame:
    """Replace ``links`` with scores based on corpus-wide pair frequencies.

    ``n_best`` counts the links that are best pairs, and ``count_sum`` sums each link's document count. Both are 0 for
    rows without links. Existing columns with those names are overwritten; all others are preserved.

    Pairs with more than ``1 / max_common_pairs`` of the total count are broadcast, so the broadcast has at most
    ``max_common_pairs`` rows. The rest use a shuffle join, which is then free of hot keys. The limit does not affect
    the result.
    """
    passthrough = struct_excluding(aligned, "links", "n_best", "count_sum")
    keyed = store(
        aligned.select(
            monotonically_increasing_id().alias("key"),
            passthrough.alias("row"),
            "links",
        )
    )
    counts = pair_counts(keyed)
    total = counts.agg(F.sum("n_documents")).first()[0] or 0
    is_common = col("n_documents") > total // max_common_pairs
    common_pairs = broadcast(counts.where(is_common))

    entries = inline(arrays_zip("links.a_ids", "links.b_ids", "links.times")).alias(
        *_PAIR, "times"
    )
    links = keyed.select("key", entries)
    rare_links = links.join(common_pairs, _PAIR, "left_anti").join(
        counts.where(~is_common), _PAIR
    )
    sums = {"n_best": col("is_best").cast("long"), "count_sum": col("n_documents")}
    scores = (
        links.join(common_pairs, _PAIR)
        .unionByName(rare_links)
        .groupBy("key")
        .agg(*[F.sum(value * col("times")).alias(name) for name, value in sums.items()])
    )
    return keyed.join(scores, "key", "left").select(
        "row.*", *[coalesce(name, lit(0)).alias(name) for name in sums]
    )


def align_ids(
    a_ids: pa.Array, a_sizes: pa.Array, b_ids: pa.Array, b_sizes: pa.Array
) -> dict[str, pa.Array]:
    """Compute the ``align`` columns from each document's A and B token ids and the byte length of each id's token."""
    a_tokens = _token_offsets(a_ids, a_sizes, "a_stop")
    b_tokens = _token_offsets(b_ids, b_sizes, "b_stop")
    boundaries = a_tokens.join(
        b_tokens, ["document", "end"], join_type="inner", use_threads=False
    )
    a_groups = _group_ids(a_ids, boundaries["a_stop"])
    b_groups = _group_ids(b_ids, boundaries["b_stop"])
    group_counts = np.bincount(boundaries["document"], minlength=len(a_ids))

    doc_indices = pa.array(
        np.repeat(np.arange(len(a_ids), dtype=np.int32), group_counts)
    )
    links = _build_links(
        _count_group_ids(a_groups), _count_group_ids(b_groups), doc_indices
    )
    pairs = links.group_by(["document", *_PAIR], use_threads=False).aggregate(
        [("times", "sum")]
    )
    pairs = pairs.take(
        np.lexsort([pairs[name] for name in ("b_id", "a_id", "document")])
    )
    offsets = prefix_sums(np.bincount(pairs["document"], minlength=len(a_ids)))

    link_arrays = [
        _to_list_array(offsets, pairs[name].combine_chunks())
        for name in (*_PAIR, "times_sum")
    ]
    sides = [
        pc.binary_join(groups.cast(pa.list_(pa.string())), ",")
        for groups in (a_groups, b_groups)
    ]
    return {
        "n_a": pc.list_value_length(a_ids).cast(pa.int64()),
        "n_b": pc.list_value_length(b_ids).cast(pa.int64()),
        "n_groups": pa.array(group_counts),
        "n_links": pa.array(
            np.diff(prefix_sums(pairs["times_sum"].to_numpy())[offsets])
        ),
        "groups": pc.binary_join(
            _to_list_array(
                prefix_sums(group_counts), pc.binary_join_element_wise(*sides, "|")
            ),
            ";",
        ),
        "links": pa.StructArray.from_arrays(link_arrays, ["a_ids", "b_ids", "times"]),
    }


def _token_offsets(ids: pa.Array, sizes: pa.Array, stop_col: str) -> pa.Table:
    """Return each token's ``document`` index, its ``end`` byte offset in that document, and the running token count."""
    doc_indices = pc.list_parent_indices(ids).cast(pa.int32())
    ends = pc.cumulative_sum_checked(sizes.take(pc.list_flatten(ids)))
    doc_starts = pa.concat_arrays([pa.array([0], ends.type), ends]).take(ids.offsets)
    stops = np.arange(1, len(ends) + 1, dtype=np.int32)
    return pa.table(
        {
            "document": doc_indices,
            "end": pc.subtract(ends, doc_starts.take(doc_indices)),
            stop_col: stops,
        }
    )


def _group_ids(ids: pa.Array, stops: pa.ChunkedArray) -> pa.Array:
    """Split all documents' ids into one list per group. Sorts ``stops``, as join output order is not guaranteed."""
    return _to_list_array(
        np.append(0, np.sort(stops.to_numpy(), kind="stable")), pc.list_flatten(ids)
    )


def _count_group_ids(groups: pa.Array) -> pa.Array:
    """Convert each group to a list of (``id``, ``times``) structs, aggregating duplicate ids in long groups only."""
    tokens = pa.table(
        {"group": pc.list_parent_indices(groups), "id": pc.list_flatten(groups)}
    )
    tokens, offsets = (
        tokens.append_column("times", pa.repeat(1, len(tokens))),
        groups.offsets,
    )
    is_long = pc.greater(pc.list_value_length(groups), SHORT_GROUP_TOKENS)
    if pc.any(is_long).as_py():
        long_mask = is_long.take(tokens["group"])
        counts = (
            tokens.filter(long_mask)
            .group_by(["group", "id"], use_threads=False)
            .aggregate([("times", "sum")])
        )
        parts = [
            tokens.filter(pc.invert(long_mask)),
            counts.rename_columns(tokens.column_names),
        ]
        tokens = pa.concat_tables(parts).sort_by("group")
        offsets = prefix_sums(np.bincount(tokens["group"]))
    fields = [tokens[name].combine_chunks() for name in ("id", "times")]
    return _to_list_array(offsets, pa.StructArray.from_arrays(fields, ["id", "times"]))


def _build_links(
    a_groups: pa.Array, b_groups: pa.Array, doc_indices: pa.Array
) -> pa.Table:
    """Cross join the A and B entries within each group, tagging each link with its ``document`` index."""
    group_indices = pc.list_parent_indices(a_groups)
    b_matches = b_groups.take(group_indices)
    a_indices = pc.list_parent_indices(b_matches)
    a = pc.list_flatten(a_groups).take(a_indices)
    b = pc.list_flatten(b_matches)
    columns = [
        doc_indices.take(group_indices).take(a_indices),
        a.field("id"),
        b.field("id"),
    ]
    return pa.table(
        [*columns, pc.multiply(a.field("times"), b.field("times"))],
        ["document", *_PAIR, "times"],
    )


def _to_list_array(offsets: np.ndarray | pa.Array, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
