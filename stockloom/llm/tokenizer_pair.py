"""Encode the same bytes with two tokenizers: a byte-level BPE (A) and a SentencePiece model (B).

Neither emits tokens that span a word and the following space, so each distinct word in a batch is encoded only once.
"""

import os
import re
from collections.abc import Iterator
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stockloom.llm.arrays import (
    Lists,
    Words,
    byte_slices,
    merge_vocabularies,
    release_memory,
    prefix_sums,
)

DEFAULT_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

A_CALL_WORDS = 256
B_CALL_BYTES = 1 << 16
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at 256.
PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}

# Lookup table by leading UTF-8 byte: true if the character is guaranteed not to be whitespace.
IS_VISIBLE = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def read_tokenizer_pair(
    a_path: str | None = None, b_path: str | None = None
) -> tuple[bytes, bytes]:
    """Read both tokenizer files, defaulting to those in ``TOKENIZER_DIR``."""
    paths = (
        path or Path(os.environ["TOKENIZER_DIR"], name)
        for path, name in zip((a_path, b_path), DEFAULT_FILES)
    )
    return tuple(Path(path).read_bytes() for path in paths)


class TokenizerPair:
    """Tokenizers A and B, with ``a_bytes`` and ``b_bytes`` mapping their token ids to bytes."""

    def __init__(self, a_model: bytes, b_model: bytes):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._a = Tokenizer.from_buffer(a_model)
        self._b = SentencePieceProcessor(model_proto=b_model)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        splits_words = (
            isinstance(self._a.pre_tokenizer, ByteLevel)
            and self._a.pre_tokenizer.use_regex
        )
        if (
            not splits_words
            or self._a.normalizer
            or None in map(self._a.token_to_id, ByteLevel.alphabet())
        ):
            raise ValueError(
                "Tokenizer A must split words by the byte-level pattern and keep every byte."
            )
        pieces = self._b.id_to_piece(list(range(len(self._b))))
        if re.search(f"[^\n{SPACE_MARK}]{SPACE_MARK}", "\n".join(pieces)):
            raise ValueError(
                "Tokenizer B must have no piece that runs on into the next word."
            )

        code_points = count(256)
        byte_decoder = {
            byte if byte in PRINTABLE_BYTES else next(code_points): byte
            for byte in range(256)
        }
        tokens = (
            self._a.id_to_token(token_id).translate(byte_decoder)
            for token_id in range(self._a.get_vocab_size())
        )
        self.a_bytes = pa.array(
            [token.encode("latin-1", "replace") for token in tokens]
        )
        self.b_bytes = pa.array(
            (
                bytes.fromhex(piece[3:5])
                if self._b.is_byte(token_id)
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        )

    def encode(
        self, texts: pa.Array, run_bytes: int
    ) -> Iterator[tuple[slice, pa.Array, pa.Array]]:
        """Yield row slices with A's and B's ids for each space-prefixed text. Special tokens are treated as plain text.

        A text that is empty, or does not round-trip exactly through both tokenizers, gets no ids from either.
        """
        row_slices = byte_slices(texts, run_bytes)
        slice_codes, words = merge_vocabularies(
            _split_space_prefixed_words(texts[rows]) for rows in row_slices
        )
        release_memory()
        a_ids = self._encode_a(words)
        b_ids, is_lossy = self._encode_b(words)
        release_memory()
        for rows, codes in zip(row_slices, slice_codes):
            lossless = codes.where(
                (codes.totals(is_lossy[codes.values]) == 0)[codes.owners()]
            )
            yield rows, lossless.expand(a_ids).to_arrow(), lossless.expand(
                b_ids
            ).to_arrow()

    def _encode_a(self, words: pa.Array) -> Lists:
        """Encode words concatenated into lines, which is twice as fast, then split the ids per word by byte length."""
        offsets, data = Lists.of_bytes(words)
        needs_split = ~IS_VISIBLE[data.take(offsets[:-1] + 1, mode="clip")]
        splits = np.append(
            np.flatnonzero(needs_split | (np.arange(len(words)) % A_CALL_WORDS == 0)),
            len(words),
        )
        lines = (
            line.tobytes().decode() for line in Lists(offsets[splits], data).each()
        )
        encoded = (
            self._a.encode_batch_fast([line], add_special_tokens=False)[0].ids
            for line in lines
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        token_offsets = prefix_sums(pc.binary_length(self.a_bytes).to_numpy()[ids])
        return Lists(np.searchsorted(token_offsets, offsets).astype(np.int32), ids)

    def _encode_b(self, words: pa.Array) -> tuple[Lists, np.ndarray]:
        """Return each word's ids and whether they fail to round-trip. The model adds the leading space itself."""
        parts, is_lossy = [], []
        for rows in byte_slices(words, B_CALL_BYTES):
            unprefixed = (
                pc.binary_replace_slice(words[rows], 0, 1, "")
                .cast(pa.string())
                .to_numpy(False)
                .tolist()
            )
            parts.append(
                pa.array(
                    self._b.encode(unprefixed, num_threads=1), pa.list_(pa.int32())
                )
            )
            tokens = pa.ListArray.from_arrays(
                parts[-1].offsets, self.b_bytes.take(parts[-1].values)
            )
            is_lossy.append(
                pc.not_equal(pc.binary_join(tokens, b""), words[rows]).to_numpy(False)
            )
        ids = pa.concat_arrays(parts)
        return Lists(ids.offsets.to_numpy(), ids.values.to_numpy()), np.concatenate(
            is_lossy
        )


def _split_space_prefixed_words(texts: pa.Array) -> Words:
    """Prefix each text with a space, then split before every single space followed by a visible character."""
    offsets, data = Lists.of_bytes(pc.binary_join_element_wise("", texts, " "))
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = is_space[1:-1] & ~is_space[:-2] & IS_VISIBLE[data[2:]]
    is_boundary[offsets] = True
    splits = np.flatnonzero(is_boundary)
    encoded = Lists(splits, data).to_binary("u1").dictionary_encode()
    return Words(
        Lists(np.searchsorted(splits, offsets), encoded.indices.to_numpy()),
        encoded.dictionary,
    )
