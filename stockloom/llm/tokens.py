"""BPE tokenization with an end-of-word suffix, encoding each distinct word in a batch only once."""

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from stockloom.llm.arrays import (
    Lists,
    Words,
    bounded_batches,
    byte_slices,
    merge_vocabularies,
    split_words,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

# Bytes of text that a task tokenizes at a time. Larger batches deduplicate more words but use more memory.
BATCH_BYTES = 40 << 20

# Bytes of text whose ids are materialized at a time. The allocator reuses small arrays but not large ones.
OUTPUT_BYTES = 1 << 20

WORDS_PER_CALL = 256

# Fast path: Latin-1 letters with trailing punctuation are already normalized and only need lowercasing.
PLAIN_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x41, 0x7B), *range(0xC0, 0x100)])
    if letter.isalpha()
)
PLAIN_MARKS = '!"#$%&)*,.:;?'
PLAIN_CHUNK = f"^[{PLAIN_LETTERS}]+[{PLAIN_MARKS}]*$"


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to the word tokenizer in ``TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer's JSON definition so that executors do not need a copy of the file."""
    return spark.sparkContext.broadcast(read_tokenizer(path))


def vocabulary(definition: str) -> dict[int, str]:
    """Return a mapping from token id to token string, including special tokens."""
    config = json.loads(definition)
    id_to_piece = {
        token_id: piece for piece, token_id in config["model"]["vocab"].items()
    }
    return id_to_piece | {
        token["id"]: token["content"] for token in config["added_tokens"]
    }


def id_dtype(vocab_size: int) -> str:
    """Return the narrowest little-endian dtype (16 or 32 bits) for ids below ``vocab_size``."""
    return "<u2" if vocab_size <= 1 << 16 else "<u4"


class WordTokenizer:
    """A byte-level BPE tokenizer that drops whitespace and marks word ends, so words can be encoded independently."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition)
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if not (suffix and tokenizer.normalizer and tokenizer.pre_tokenizer):
            raise ValueError(
                "The tokenizer must be a BPE model with word ends, a normalizer and a pre-tokenizer."
            )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._specials = [
            token.content
            for _, token in sorted(tokenizer.get_added_tokens_decoder().items())
        ]
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, self._specials)) or '(?!)'})"
        )
        self._has_plain_chunks = (
            self._spaced(PLAIN_LETTERS + PLAIN_MARKS)
            == f"{PLAIN_LETTERS.lower()} {PLAIN_MARKS}"
        )

        self._merger = Tokenizer(tokenizer.model)
        self._merger.pre_tokenizer = Sequence(
            [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self._merger.add_special_tokens(self._specials)
        vocab = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                vocab[piece]
                for piece in vocab
                if piece.endswith(suffix) or piece in self._specials
            ]
        ] = True

    def split(self, texts: pa.Array) -> tuple[list[Lists], Words]:
        """Normalize and pre-tokenize each text into words. A special token counts as one word.

        Return the chunk codes for each slice of rows, and a ``Words`` mapping each chunk to its words. Callers can
        expand one slice at a time to avoid holding the words of all texts in memory.
        """
        slice_codes, chunks = merge_vocabularies(
            split_words(texts[rows]) for rows in byte_slices(texts, OUTPUT_BYTES)
        )
        return slice_codes, split_words(self._spaced_chunks(chunks))

    def encode_words(self, words: pa.Array) -> Lists:
        """Return the token ids of each word produced by ``split``."""
        offsets = np.append(np.arange(0, len(words), WORDS_PER_CALL), len(words))
        lines = pc.binary_join(
            pa.ListArray.from_arrays(offsets, words), " "
        ).to_pylist()
        encoded = (
            self._merger.encode_batch_fast([line], add_special_tokens=False)[0].ids
            for line in lines
        )
        return self.by_word(np.fromiter(chain.from_iterable(encoded), np.int32))

    def by_word(self, ids: np.ndarray) -> Lists:
        """Group a flat array of token ids by word, splitting after each end-of-word token."""
        return Lists(np.append(0, np.flatnonzero(self._ends_word[ids]) + 1), ids)

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Lists]]:
        """Yield batch slices with the ids of each full ``text``, adding no special tokens. A null text has no ids."""
        for batch in bounded_batches(batches, "text", BATCH_BYTES):
            (offsets, codes), chunks = split_words(batch["text"])
            words = split_words(self._spaced_chunks(chunks))
            chunk_ids = words.codes.expand(self.encode_words(words.distinct))
            for rows in byte_slices(batch["text"], OUTPUT_BYTES):
                bounds = offsets[rows.start : rows.stop + 1]
                yield batch[rows], Lists(
                    bounds - bounds[0], codes[bounds[0] : bounds[-1]]
                ).expand(chunk_ids)

    def _spaced_chunks(self, chunks: pa.Array) -> pa.Array:
        """Normalize each whitespace-delimited chunk into space-separated words."""
        letters = pc.ascii_rtrim(chunks, PLAIN_MARKS)
        punctuation = pc.utf8_ltrim(chunks, PLAIN_LETTERS)
        normalized = pc.binary_join_element_wise(
            pc.utf8_lower(letters), punctuation, " "
        )
        needs_fallback = pc.invert(
            pc.and_(
                pc.match_substring_regex(chunks, PLAIN_CHUNK), self._has_plain_chunks
            )
        )
        fallbacks = pa.array(
            map(self._spaced, chunks.filter(needs_fallback).to_pylist()), pa.string()
        )
        return pc.replace_with_mask(normalized, needs_fallback, fallbacks)

    def _spaced(self, chunk: str) -> str:
        words = []
        for part in self._special_pattern.split(chunk):
            if part in self._specials:
                words.append(part)
            else:
                normalized = self._normalizer.normalize_str(part)
                words += [
                    normalized[start:stop]
                    for _, (start, stop) in self._splitter.pre_tokenize_str(normalized)
                ]
        return " ".join(words)
