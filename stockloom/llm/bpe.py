"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via a lookup table of token pieces.

Documents are hash-partitioned into blocks, and words into buckets. Each block sends its distinct words to their
buckets, where each word is encoded once, and the resulting ids are joined back to the word positions in the block.
Even the most frequent word is therefore shuffled only once per block, and each task holds only its own words.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from stockloom.llm.arrays import (
    Lists,
    bounded_batches,
    release_memory,
    run_start_mask,
    text_hashes,
)
from stockloom.llm.steps import struct_excluding, group_count, select_id_and_text
from stockloom.llm.tokens import (
    OUTPUT_BYTES,
    WordTokenizer,
    id_dtype,
    read_tokenizer,
    broadcast_tokenizer,
    vocabulary,
)
from stockloom.session import shuffle_partitions

BLOCK_BYTES = 6 << 20

# Number of rows a task decodes at a time.
DECODE_ROWS = 64


def encode(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and each full text's token ``ids``, exactly matching the tokenizer without special tokens.

    Each input row produces one output row, regardless of its id or duplicates. A null or empty text has no ids, other
    columns are ignored, and empty input returns no rows. ``block_bytes`` does not affect the result.
    """
    spark = documents.sparkSession
    n_partitions = shuffle_partitions(spark)
    n_blocks = max(n_partitions, group_count(documents, block_bytes))
    table = _WordTable(broadcast_tokenizer(spark, tokenizer_path), buckets=n_blocks)

    with_block = select_id_and_text(documents).withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(n_blocks))
    )
    compressed = with_block.mapInArrow(
        _compress, "doc_id long, text binary, block long"
    )
    by_block = compressed.repartition(n_partitions, "block").groupBy("block")
    requests = by_block.applyInArrow(
        lambda block: _release_memory_and_return(table.ask(block)),
        "block long, bucket long, words string",
    )
    by_bucket = requests.repartition(n_partitions, "bucket").groupBy("bucket")
    responses = by_bucket.applyInArrow(
        lambda bucket: _release_memory_and_return(table.answer(bucket)),
        "block long, bucket long, ids binary",
    )
    cogrouped = by_block.cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, ids: _release_memory_and_return(table.fill_in(block, ids)),
        "doc_id long, ids array<int>",
    )


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Replace ``ids`` with ``text``: the token pieces, including special tokens, joined by single spaces.

    Unknown and null ids are skipped, and null or empty ``ids`` produce an empty string. An existing ``text`` column is
    overwritten; all others are preserved. The lookup table is only as large as the vocabulary, so it is broadcast to
    avoid a shuffle. Each task joins its distinct ids to that table and maps the pieces back by position.
    """
    ids, pieces = zip(*vocabulary(read_tokenizer(tokenizer_path)).items())
    lookup = encoded.sparkSession.sparkContext.broadcast(
        pa.table({"id": pa.array(ids, pa.int32()), "piece": pieces})
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_memory()
            distinct_ids = pa.table({"id": pc.unique(batch["ids"].flatten())})
            matches = distinct_ids.join(
                lookup.value, "id", join_type="inner", use_threads=False
            )
            for rows in (
                batch.slice(start, DECODE_ROWS)
                for start in range(0, len(batch), DECODE_ROWS)
            ):
                yield pa.record_batch(
                    {
                        "others": rows["others"],
                        "text": _decode_texts(rows["ids"], matches),
                    }
                )

    df = encoded.select(
        struct_excluding(encoded, "ids", "text").alias("others"),
        col("ids").cast("array<int>"),
    )
    schema = StructType([df.schema["others"], StructField("text", StringType())])
    return df.mapInArrow(decode_batches, schema).select("others.*", "text")


class _WordTable:
    """The three steps of the word-to-ids join. Words are requested in a fixed order, so responses need only ids."""

    def __init__(self, definition: Broadcast, buckets: int):
        self._definition = definition
        self._buckets = buckets
        self._dtype = id_dtype(max(vocabulary(definition.value)) + 1)

    def ask(self, block: pa.Table) -> pa.Table:
        """Build a block's lookup requests: one row of space-separated distinct words per bucket."""
        words = self._in_order(self._tokenizer.split(_decompress(block))[1].distinct)
        buckets = words["bucket"].to_numpy()
        starts = np.flatnonzero(run_start_mask(buckets))
        word_lists = pa.ListArray.from_arrays(
            np.append(starts, len(words)), words["word"].combine_chunks()
        )
        columns = {"bucket": buckets[starts], "words": pc.binary_join(word_lists, " ")}
        return pa.table({"block": pa.repeat(block["block"][0], len(starts)), **columns})

    def answer(self, requests: pa.Table) -> pa.Table:
        """Encode each distinct word in a bucket once, and return the token ids for each block's request."""
        word_lists = pc.split_pattern(requests["words"].combine_chunks(), " ")
        words = word_lists.flatten().dictionary_encode()
        encoded = self._tokenizer.encode_words(words.dictionary)
        ids = Lists(word_lists.offsets.to_numpy(), words.indices.to_numpy()).expand(
            encoded
        )
        return requests.drop_columns("words").append_column(
            "ids", ids.to_binary(self._dtype)
        )

    def fill_in(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Replace every word occurrence in the block's documents with its token ids."""
        runs, (chunks, words) = self._tokenizer.split(_decompress(block))
        ids = Lists.from_binary(
            responses.sort_by("bucket")["ids"], self._dtype
        ).values.astype(np.int32)
        sorted_positions = np.argsort(self._in_order(words)["code"].to_numpy())
        chunk_ids = Lists(chunks.offsets, sorted_positions[chunks.values]).expand(
            self._tokenizer.by_word(ids)
        )
        token_ids = pa.chunked_array(run.expand(chunk_ids).to_arrow() for run in runs)
        return pa.table({"doc_id": block["doc_id"], "ids": token_ids})

    @cached_property
    def _tokenizer(self) -> WordTokenizer:
        return WordTokenizer(self._definition.value)

    def _in_order(self, words: pa.Array) -> pa.Table:
        buckets = (text_hashes(words) % np.uint64(self._buckets)).view(np.int64)
        bucketed_words = pa.table(
            {"bucket": buckets, "word": words, "code": np.arange(len(words))}
        )
        return bucketed_words.sort_by([("bucket", "ascending"), ("word", "ascending")])


def _release_memory_and_return(result: pa.Table) -> pa.Table:
    """Release a step's unused working memory and return its result unchanged."""
    release_memory()
    return result


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress ``text`` with zstd. Text dominates the shuffle, which ends up a third smaller than with Spark's codec."""
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in bounded_batches(batches, "text", OUTPUT_BYTES):
        compressed = pa.array(
            map(compressor.compress, Lists.of_bytes(batch["text"]).each()), pa.binary()
        )
        yield batch.set_column(1, "text", compressed)


def _decompress(block: pa.Table) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdDecompressor().decompress, block["text"].to_numpy()),
        pa.string(),
    )


def _decode_texts(ids: pa.Array, lookup: pa.Table) -> pa.Array:
    indices = pc.index_in(ids.flatten(), lookup["id"]).fill_null(-1).to_numpy()
    matched = Lists.of_sizes(
        pc.list_value_length(ids).fill_null(0).to_numpy(), indices
    ).where(indices >= 0)
    pieces = lookup["piece"].take(matched.values).combine_chunks()
    return pc.binary_join(pa.ListArray.from_arrays(matched.offsets, pieces), " ")
