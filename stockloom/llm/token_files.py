"""Read and write a corpus as Huffman-coded token ids, sorted by document id.

A token folder contains:

- ``parts/``: Parquet files range-partitioned by id, with one row per document: ``doc_id``, ``n_tokens``, the encoded
  ``payload``, its blocks' bit offsets (``checkpoints``), its ``part`` and its token offset in that part (``before``).
- ``manifest.json``: the code length of each token id, the block size in ids, and the token offset of each part. It is
  written last, so a folder without it is incomplete.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, spark_partition_id, xxhash64

from stockloom.llm.arrays import Lists, bounded_batches, prefix_sums
from stockloom.llm.huffman import HuffmanCode, code_lengths
from stockloom.llm.steps import select_id_and_text, store
from stockloom.llm.tokens import (
    END_ID,
    WordTokenizer,
    id_dtype,
    broadcast_tokenizer,
    vocabulary,
)
from stockloom.sources.filesystem import SharedPath

MAX_CODE_BITS = 20
BLOCK_IDS = 256

# Huffman coding makes many passes over its arrays, so it is fastest when they fit in the CPU cache.
ENCODE_BATCH_BYTES = 1 << 19

# Payloads are already compressed and are unique, so disable compression and dictionary encoding.
PART_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 32 << 20,
}
PART_SCHEMA = "doc_id long, n_tokens long, payload binary, checkpoints array<long>, part int, before long"


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    max_code_bits: int = MAX_CODE_BITS,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write the result to a new token folder.

    The Huffman code is built from corpus-wide token counts. A null or empty text yields only the end id. Rows with a
    null ``doc_id`` sort last, and rows with a duplicate one are all written, ordered by the hash of their token ids.
    Other columns are ignored. Empty input produces a valid, empty folder.
    """
    spark = documents.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    vocab_size = max(end_id, *vocabulary(tokenizer.value)) + 1
    dtype = id_dtype(vocab_size)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in WordTokenizer(tokenizer.value).encode(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids.ending_with(end_id).to_binary(dtype),
                }
            )

    tokens = store(
        select_id_and_text(documents).mapInArrow(tokenize, "doc_id long, ids binary")
    )
    lengths = code_lengths(_id_counts(tokens, dtype, vocab_size), max_code_bits)
    ordered = tokens.orderBy(asc_nulls_last("doc_id"), xxhash64("ids")).withColumn(
        "part", spark_partition_id()
    )
    _huffman_encode(ordered, dtype, HuffmanCode(lengths, block_ids)).write.options(
        **PART_OPTIONS
    ).parquet(f"{folder}/parts")

    sizes = dict(_read_parts(spark, folder).groupBy("part").sum("n_tokens").collect())
    starts = prefix_sums([sizes.get(part, 0) for part in range(max(sizes, default=0))])
    manifest = {
        "block_ids": block_ids,
        "part_starts": starts.tolist(),
        "code_lengths": lengths.tolist(),
    }
    SharedPath(spark, f"{folder}/manifest.json").create_text(json.dumps(manifest))


def read_tokens(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset (``start``), ``n_tokens`` and little-endian 32-bit ``ids``.

    A ``where`` predicate on ``doc_id`` is pushed down to the Parquet scan, so only matching documents are decoded.
    """
    manifest = json.loads(SharedPath(spark, f"{folder}/manifest.json").read_text())
    codec = HuffmanCode(
        np.array(manifest["code_lengths"], np.uint8), manifest["block_ids"]
    )
    part_starts = np.array(manifest["part_starts"], np.int64)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "payload", ENCODE_BATCH_BYTES):
            payloads = Lists.from_binary(batch["payload"], "u1")
            sizes = batch["n_tokens"].to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": part_starts[batch["part"].to_numpy()]
                    + batch["before"].to_numpy(),
                    "n_tokens": sizes,
                    "ids": codec.decode(
                        payloads, Lists.from_arrow(batch["checkpoints"]), sizes
                    ).to_binary("<u4"),
                }
            )

    parts = _read_parts(spark, folder)
    filtered = parts if where is None else parts.where(where)
    return filtered.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_parts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(PART_SCHEMA).parquet(f"{folder}/parts")


def _id_counts(tokens: DataFrame, dtype: str, vocab_size: int) -> np.ndarray:
    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(vocab_size, np.int64)
        for batch in bounded_batches(batches, "ids", ENCODE_BATCH_BYTES):
            partial_counts += np.bincount(
                Lists.from_binary(batch["ids"], dtype).values, minlength=vocab_size
            )
        yield pa.record_batch(
            {
                "id": np.flatnonzero(partial_counts),
                "count": partial_counts[partial_counts > 0],
            }
        )

    totals = (
        tokens.select("ids")
        .mapInArrow(count_ids, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _huffman_encode(tokens: DataFrame, dtype: str, codec: HuffmanCode) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = [0]
        for batch in bounded_batches(batches, "ids", ENCODE_BATCH_BYTES):
            ids = Lists.from_binary(batch["ids"], dtype)
            starts = starts[-1] + ids.offsets
            payloads, checkpoints = codec.encode(ids)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": ids.sizes,
                    "payload": payloads.to_binary("u1"),
                    "checkpoints": checkpoints.to_arrow(),
                    "part": batch["part"],
                    "before": starts[:-1],
                }
            )

    return tokens.mapInArrow(encode, PART_SCHEMA)
