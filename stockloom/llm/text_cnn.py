"""A convolutional text classifier (Kim, 2014) over hashed word embeddings.

A word vector is the sum of several rows of a hashed embedding table: one for the word and one for each of its stems,
which inflected forms share. Filters of several widths are convolved over the full text, the top activations of each
are kept (k-max pooling; Kalchbrenner et al., 2014), and a logistic layer combines them, so multiple matches outweigh
a single one. Only embeddings seen in training are stored; all others are zero.
"""

import io
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockloom.llm.arrays import (
    Lists,
    prefix_sums,
    split_words,
    run_start_mask,
    text_hashes,
)

HASH_BITS = 30
STEM_LETTERS = (5, 7)
DIMENSIONS = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4
SPAN = max(FILTER_WIDTHS)

# Activations kept per filter and text. Values within PEAK_GAP count as one, so repeating a word has no effect.
PEAKS = 3
PEAK_GAP = 1e-4

# Maximum number of windows convolved at a time, regardless of text length.
WINDOWS_PER_STEP = 1 << 14

# Minimum document frequency for an embedding to be trained. Rarer ones would only overfit their texts.
MIN_TEXTS_PER_ROW = 3
EPOCHS = 4
MIN_STEPS = 300
TEXTS_PER_STEP = 32
LEARNING_RATE = 0.1
EMBEDDING_RATE = 0.01
WORD_DROPOUT = 0.3
BLAME_ROUNDS = 4


class HashedTexts(NamedTuple):
    """Dictionary-encoded texts, with the hash buckets of each distinct word and its stems."""

    codes: Lists
    buckets: np.ndarray


def hash_texts(texts: pa.Array) -> HashedTexts:
    """Split texts into lowercase alphanumeric words, and hash each word and its stems."""
    chunks = split_words(texts)
    words = chunks.rewritten(
        pc.replace_substring_regex(
            pc.utf8_lower(chunks.distinct), r"[^\pL\pM\pN]+", " "
        )
    )
    hashes = [text_hashes(words.distinct)]
    for stem_length in STEM_LETTERS:
        stems = pc.utf8_slice_codeunits(
            words.distinct, 0, stem_length
        ).dictionary_encode()
        # An odd multiplier per stem length keeps a short word from colliding with its own stems.
        hashes.append(
            (text_hashes(stems.dictionary) * np.uint64(2 * stem_length + 1))[
                stems.indices.to_numpy()
            ]
        )
    return HashedTexts(
        words.codes, (np.stack(hashes, axis=1) >> (64 - HASH_BITS)).astype(np.int32)
    )


@dataclass
class TextCnn:
    """The CNN model. ``embeddings`` has one row per entry in ``buckets``, plus a final zero row for unknown buckets."""

    buckets: np.ndarray
    embeddings: np.ndarray
    kernels: np.ndarray
    kernel_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def from_bytes(cls, data: bytes) -> "TextCnn":
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the model as a NumPy archive for storage or broadcast."""
        np.savez(archive := io.BytesIO(), **vars(self))
        return archive.getvalue()

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation."""
        codes, buckets = hash_texts(texts)
        vectors = self.word_vectors(self.rows_of(buckets))
        padded, edges = _pad_sequences(codes, len(vectors))
        vectors = np.vstack([vectors, self.embeddings[-1]])
        pooled = np.full((len(texts), PEAKS, len(self.kernels)), -np.inf, vectors.dtype)
        for start in range(0, edges[-1], WINDOWS_PER_STEP):
            conv_out = self.responses(
                vectors.take(
                    padded[start : start + WINDOWS_PER_STEP + SPAN - 1], axis=0
                )
            )
            rows = slice(
                np.searchsorted(edges, start, "right") - 1,
                np.searchsorted(edges, start + conv_out.shape[1]),
            )
            # The first text may have started in an earlier step, so include its running top-k in the pooling.
            conv_out = np.hstack([pooled[rows.start].T, conv_out])
            pooled[rows] = _k_max_pool(
                conv_out, np.append(0, edges[rows][1:] - start + PEAKS)
            )
        return self.output(pooled)[1]

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        indices = pc.index_in(buckets.ravel(), pa.array(self.buckets))
        return indices.fill_null(len(self.buckets)).to_numpy().reshape(buckets.shape)

    def word_vectors(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(column, axis=0) for column in rows.T)

    def responses(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each filter's convolution output for the window starting at each position."""
        num_windows = len(vectors) - SPAN + 1
        return sum(
            self.kernels[:, tap] @ vectors[tap : tap + num_windows].T
            for tap in range(SPAN)
        )

    def output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the hidden layer and output probability from each text's pooled activations."""
        hidden = np.maximum(pooled + self.kernel_bias, 0)
        return hidden, 0.5 + 0.5 * np.tanh(
            (np.tensordot(hidden, self.weights) + self.bias) / 2
        )


def train(texts: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> TextCnn:
    """Fit all layers by stochastic gradient descent. Each text is given as the hash buckets of its words."""
    rng = np.random.default_rng(seed)
    model = _initial_model(texts, labels, rng)
    if not texts:
        return model
    rows = list(
        Lists.of_sizes(
            [len(text) for text in texts], model.rows_of(np.concatenate(texts))
        ).each()
    )
    padding_idx = len(model.buckets)
    params = (model.kernels, model.kernel_bias, model.weights, model.bias)
    squared_grad_sums = [np.full_like(param, 1e-3) for param in params]

    for _ in range(max(MIN_STEPS, EPOCHS * len(texts) // TEXTS_PER_STEP)):
        batch_idx = rng.integers(len(texts), size=TEXTS_PER_STEP)
        batch = Lists.of_sizes(
            [len(rows[i]) for i in batch_idx],
            np.concatenate([rows[i] for i in batch_idx]),
        )
        # Word dropout keeps the model from learning only the most predictive word of each text.
        batch.values[rng.random(len(batch.values)) < WORD_DROPOUT] = padding_idx
        dense_grads, active_rows, embedding_grads = gradients(
            model, batch, labels[batch_idx]
        )
        for param, squared_grad_sum, grad in zip(
            params, squared_grad_sums, dense_grads
        ):
            squared_grad_sum += grad**2
            param -= LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
        np.subtract.at(model.embeddings, active_rows, EMBEDDING_RATE * embedding_grads)
        model.embeddings[padding_idx] = 0
    return model


def gradients(
    model: TextCnn, rows: Lists, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Backpropagate the mean log loss.

    Return the dense layers' gradients, the embedding rows selected by pooling, and those rows' gradients.
    """
    padded, edges = _pad_sequences(rows, len(model.buckets))
    vectors = model.word_vectors(padded)
    conv_out = model.responses(vectors)
    pooled = _k_max_pool(conv_out, edges[:-1])
    texts = zip(pooled, pairwise(edges))
    top_idx = np.stack(
        [
            start + (conv_out[:, start:stop] == top[..., None]).argmax(2)
            for top, (start, stop) in texts
        ]
    )
    hidden, probability = model.output(pooled)

    error = (probability - labels) / len(labels)
    pooled_grads = error[:, None, None] * model.weights * (hidden > 0)
    windows = top_idx[..., None] + np.arange(SPAN)
    kernel_grads = (
        np.einsum("bkf,bkftd->ftd", pooled_grads, vectors[windows]) * _filter_masks()
    )
    embedding_grads = (pooled_grads[..., None, None] * model.kernels)[..., None, :]
    dense = [
        kernel_grads,
        pooled_grads.sum(axis=(0, 1)),
        np.tensordot(error, hidden, 1),
        error.sum(keepdims=True),
    ]
    return dense, padded[windows], embedding_grads


def _k_max_pool(conv_out: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the top-k distinct activations, indexed by (text, rank, filter) and padded with ``-inf``."""
    sizes = np.diff(starts, append=conv_out.shape[1])
    top_k = [np.maximum.reduceat(conv_out, starts, axis=1)]
    while len(top_k) < PEAKS:
        conv_out = np.where(
            conv_out < np.repeat(top_k[-1] - PEAK_GAP, sizes, axis=1), conv_out, -np.inf
        )
        top_k.append(np.maximum.reduceat(conv_out, starts, axis=1))
    return np.stack(top_k).transpose(2, 0, 1)


def _pad_sequences(sequences: Lists, padding_idx: int) -> tuple[np.ndarray, np.ndarray]:
    """Pad sequences so that no window spans two. Return the padded values and each sequence's window offset."""
    padded = np.insert(
        sequences.values, np.repeat(sequences.offsets, SPAN - 1), padding_idx, axis=0
    )
    return padded, prefix_sums(sequences.sizes + SPAN - 1)


def _filter_masks() -> np.ndarray:
    """Return a mask of the window positions that each filter covers."""
    return (np.arange(SPAN) < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None])[
        :, :, None
    ]


def _initial_model(
    texts: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> TextCnn:
    """Initialize weights randomly, with bucket attributions in one embedding dimension that every filter reads.

    Max pooling only backpropagates through a text's top window, which under purely random initialization is rarely
    the relevant one.
    """
    buckets, attributions = _bucket_attributions(texts, labels)
    embeddings = np.zeros((len(buckets) + 1, DIMENSIONS), np.float32)
    embeddings[:-1] = rng.normal(0, 0.01, (len(buckets), DIMENSIONS))
    embeddings[:-1, 0] = attributions / max(attributions.max(initial=0), 1e-9)
    kernels = (
        rng.normal(0, 0.1, (len(_filter_masks()), SPAN, DIMENSIONS)) * _filter_masks()
    ).astype(np.float32)
    kernels[:, 0, 0] += 1
    positive_rate = (labels.sum() + 0.1) / (len(labels) + 1)
    prior_logit = np.log([positive_rate / (1 - positive_rate)])
    weights = np.full((PEAKS, len(kernels)), 0.5 / PEAKS)
    return TextCnn(
        buckets, embeddings, kernels, np.zeros(len(kernels)), weights, prior_logit
    )


def _bucket_attributions(
    texts: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets frequent enough to train, and how much each explains the positive labels of its texts."""
    sorted_buckets = [np.sort(text, axis=None) for text in texts]
    bucket_sets = [buckets[run_start_mask(buckets)] for buckets in sorted_buckets]
    encoded = pa.array(
        np.concatenate([np.empty(0, np.int32), *bucket_sets])
    ).dictionary_encode()
    codes = Lists.of_sizes(
        [len(buckets) for buckets in bucket_sets], encoded.indices.to_numpy()
    )
    doc_freq = np.bincount(codes.values)
    is_frequent = doc_freq >= MIN_TEXTS_PER_ROW
    candidates = codes.where(is_frequent[codes.values] & (labels > 0)[codes.owners()])
    text_idx = candidates.owners()
    attributions = np.ones(len(doc_freq))
    for _ in range(BLAME_ROUNDS):
        weights = (
            attributions[candidates.values]
            / np.bincount(text_idx, attributions[candidates.values])[text_idx]
        )
        attributions = np.bincount(candidates.values, weights, len(doc_freq)) / (
            doc_freq + MIN_TEXTS_PER_ROW
        )
    return encoded.dictionary.to_numpy()[is_frequent], attributions[is_frequent]
