"""General string expressions. Whitespace here means Unicode whitespace, which ``trim`` does not handle."""

import re
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    length,
    lit,
    regexp_count,
    regexp_replace,
    when,
)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def collapse_spaces(text: Column) -> Column:
    """Replace consecutive whitespace with a single space."""
    return regexp_replace(text, r"(?U)\s+", " ")


def uppercase_count(text: Column) -> Column:
    """Count the uppercase characters in any Unicode script."""
    return regexp_count(text, lit(r"\p{IsUppercase}"))


def contains_any(text: Column, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any of the keywords as a substring (case-sensitive)."""
    return text.rlike("|".join(map(re.escape, keywords)))


def label_by_keyword(
    text: Column, rules: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first label with a keyword found in the text, or ``default``. Null input returns null."""
    matches = [
        when(contains_any(text, keywords), label) for label, keywords in rules.items()
    ]
    return when(text.isNotNull(), coalesce(*matches, lit(default)))


def common_subsequence_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common subsequence (LCS), or null if either string is null.

    Spark has no built-in LCS function. This uses the bit-parallel algorithm of Crochemore et al. (2001), which computes
    a full row of the dynamic programming table in a few operations on one integer, regardless of string length.
    """

    def compute_lcs_length(left_text: str | None, right_text: str | None) -> int | None:
        if left_text is None or right_text is None:
            return None
        char_masks = dict.fromkeys(left_text + right_text, 0)
        for pos, char in enumerate(left_text):
            char_masks[char] |= 1 << pos
        unmatched = full_mask = (1 << len(left_text)) - 1
        for char in right_text:
            matches = unmatched & char_masks[char]
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
        return len(left_text) - unmatched.bit_count()

    @arrow_udf("int")
    def lcs_length_udf(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(
            map(compute_lcs_length, left_texts.to_pylist(), right_texts.to_pylist()),
            pa.int32(),
        )

    # Mark the UDF nondeterministic so that Spark doesn't inline it into a downstream filter and evaluate it twice.
    return lcs_length_udf.asNondeterministic()(left, right)


def similarity_score(left: Column, right: Column) -> Column:
    """Return the percentage (0 to 100) of both strings' characters that are in their longest common subsequence."""
    total_length = length(left) + length(right)
    return when(total_length == 0, 100.0).otherwise(
        common_subsequence_length(left, right) * 200.0 / total_length
    )
