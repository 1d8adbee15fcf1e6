"""Text statistics used by the quality rules. Words are delimited by ASCII whitespace."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from stockloom.llm.arrays import (
    Lists,
    byte_slices,
    split_words,
    run_start_mask,
    window_start_mask,
    window_hashes,
)

REPEAT_WINDOW = 5
BATCH_BYTES = 4 << 20

SYMBOL = r"[#*$%&|<>]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
PROSE_WORD = r"^[\p{Ps}\p{Pi}\"'¿¡]?[\pL\pM]+([-'’][\pL\pM]+)*[\p{Pe}\p{Pf}\"']?[.,;:!?]?[\p{Pe}\p{Pf}\"']?$"
SENTENCE_END = r"[.!?。।؟][\p{Pe}\p{Pf}\"']?$"

# The most common stop words in English, German, French and Spanish.
STOP_WORDS = (
    "a and are as be by for from in is it of on that the this to was with "
    "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de du en est et la le les par pas pour que qui sur un une "
    "al con del el es las los para por se su una y"
).split()

SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters that are symbols",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a window of five that occurs more than once, its first occurrence included",
    "n_lines": "lines with a word",
    "n_prose_words": "words of letters, with no more punctuation than prose has",
    "n_letterless_words": "words without a letter",
    "n_upper_words": "words in capitals",
    "n_stop_words": "function words",
    "n_sentence_ends": "words that end a sentence",
    "n_echo_words": "words that equal the word before",
}


def text_signals(text: Column) -> Column:
    """Return a struct of the ``SIGNALS`` computed over the full text. All are 0 for null or blank text."""

    def compute_signals(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                count_signals(texts[batch_slice])
                for batch_slice in byte_slices(texts, BATCH_BYTES)
            ]
        )

    return arrow_udf(compute_signals, ", ".join(f"{name} long" for name in SIGNALS))(
        text
    )


def count_signals(texts: pa.Array) -> pa.StructArray:
    word_ids, vocabulary = split_words(texts)

    def sum_per_text(vocabulary_values: pa.Array) -> np.ndarray:
        return word_ids.totals(vocabulary_values.to_numpy(False)[word_ids.values])

    n_lines, n_distinct_lines = _line_counts(texts)
    normalised_words = pc.utf8_lower(pc.ascii_trim(vocabulary, string.punctuation))
    counts = {
        "n_words": word_ids.sizes,
        "word_chars": sum_per_text(pc.utf8_length(vocabulary)),
        "n_symbols": sum_per_text(pc.count_substring_regex(vocabulary, SYMBOL)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": word_ids.totals(
            _in_repeated_window(word_ids, len(vocabulary))
        ),
        "n_lines": n_lines,
        "n_prose_words": sum_per_text(pc.match_substring_regex(vocabulary, PROSE_WORD)),
        "n_letterless_words": sum_per_text(
            pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))
        ),
        "n_upper_words": sum_per_text(pc.utf8_is_upper(vocabulary)),
        "n_stop_words": sum_per_text(pc.is_in(normalised_words, pa.array(STOP_WORDS))),
        "n_sentence_ends": sum_per_text(
            pc.match_substring_regex(vocabulary, SENTENCE_END)
        ),
        "n_echo_words": word_ids.totals(
            (word_ids.values == np.roll(word_ids.values, -1))
            & window_start_mask(word_ids, 2)
        ),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in SIGNALS], list(SIGNALS)
    )


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    split_lines = pc.split_pattern(texts.fill_null(""), "\n")
    encoded = split_lines.flatten().dictionary_encode()
    lines = Lists(split_lines.offsets.to_numpy(), encoded.indices.to_numpy())
    lines = lines.where(
        pc.match_substring_regex(encoded.dictionary, WORD_CHARACTER).to_numpy(False)[
            lines.values
        ]
    )
    row_line_keys = np.sort(lines.owners().astype(np.int64) << 32 | lines.values)
    return lines.sizes, np.bincount(
        row_line_keys[run_start_mask(row_line_keys)] >> 32, minlength=len(texts)
    )


def _in_repeated_window(word_ids: Lists, vocabulary_size: int) -> np.ndarray:
    """Flag words in an n-gram that repeats within its text. Candidates are found by hash, then compared exactly."""
    row_indices = word_ids.owners()
    word_hashes = np.random.default_rng(0).integers(
        1 << 63, size=vocabulary_size, dtype=np.uint64
    )
    hashes = window_hashes(
        word_hashes[word_ids.values], REPEAT_WINDOW
    ) + row_indices.astype(np.uint64)
    sorted_hashes = np.sort(hashes)
    is_candidate = pc.is_in(
        hashes, pa.array(sorted_hashes[~run_start_mask(sorted_hashes)])
    ).to_numpy(False)
    candidates = np.flatnonzero(
        is_candidate & window_start_mask(word_ids, REPEAT_WINDOW)
    )

    windows = np.stack(
        [
            row_indices[candidates],
            *(word_ids.values[candidates + shift] for shift in range(REPEAT_WINDOW)),
        ]
    )
    order = np.lexsort(windows)
    equals_next = np.flatnonzero(
        (windows[:, order[1:]] == windows[:, order[:-1]]).all(axis=0)
    )
    repeat_starts = candidates[order[np.append(equals_next, equals_next + 1)]]
    is_covered = np.zeros(len(hashes), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[repeat_starts + shift] = True
    return is_covered
