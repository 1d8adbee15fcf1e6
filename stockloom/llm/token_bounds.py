"""A column expression for an upper bound on token count, derived from a BPE tokenizer with an end-of-word suffix.

The token count never exceeds the number of non-whitespace bytes, and a word that the tokenizer does not split counts
as one token. Two adjacent mergeable letters never both remain single tokens, which saves one token for each such pair
that starts at least three letters after the previous one.
"""

import json
import re
import sys
import unicodedata
from functools import cache
from itertools import groupby
from string import ascii_lowercase
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, octet_length, regexp_count, regexp_replace
from tokenizers import Tokenizer

from stockloom.llm.tokens import read_tokenizer

# Maximum bytes that Unicode normalization adds per combining accent and per decomposed character.
ACCENT_GROWTH = 3
DECOMPOSITION_GROWTH = 8


class _Patterns(NamedTuple):
    whole_word: str
    mergeable_pair: str
    decomposing: str


def token_bound(text: Column, tokenizer_path: str | None = None) -> Column:
    """Return an upper bound on the text's token count: tight for common words, about 50% over for rare ones."""
    patterns = _build_patterns(read_tokenizer(tokenizer_path))
    reduced = regexp_replace(lower(text), patterns.whole_word, "0")
    savings = regexp_count(reduced, lit(rf"\s|{patterns.mergeable_pair}"))
    growth = ACCENT_GROWTH * regexp_count(text, lit(r"[\u0300-\u036f]"))
    growth += DECOMPOSITION_GROWTH * regexp_count(text, lit(patterns.decomposing))
    return octet_length(reduced) - savings + growth


@cache
def _build_patterns(definition: str) -> _Patterns:
    """Build the regexes for ``token_bound`` from a tokenizer's JSON definition.

    Words and pairs match only ASCII letters between ASCII characters, and not near an apostrophe, which may split
    a word.
    """
    model = Tokenizer.from_str(definition).model
    model_config = json.loads(definition)["model"]
    if not (word_suffix := model_config.get("end_of_word_suffix")):
        raise ValueError("The tokenizer must be a BPE model with word ends.")
    matches = (
        re.fullmatch(f"([a-z]+){re.escape(word_suffix)}", piece)
        for piece in model_config["vocab"]
    )
    words = sorted(
        match[1] for match in matches if match and len(model.tokenize(match[1])) == 1
    )
    merges = {
        tuple(merge.split() if isinstance(merge, str) else merge)
        for merge in model_config["merges"]
    }

    def pair_regex(suffix: str) -> str:
        letters = ascii_lowercase
        return _build_trie_regex(
            [a + b for a in letters for b in letters if (a, b + suffix) in merges]
        )

    non_nfc = (
        ch
        for ch in map(chr, range(sys.maxunicode))
        if not unicodedata.is_normalized("NFC", ch)
    )
    expanding = "".join(
        ch
        for ch in non_nfc
        if len(unicodedata.normalize("NFC", ch).encode()) > len(ch.encode())
    )
    word_end = r"(?![a-z\P{ASCII}])"
    return _Patterns(
        whole_word=rf"(?<![a-z'\P{{ASCII}}]){_build_trie_regex(words)}{word_end}",
        mergeable_pair=rf"(?=[a-z]{{2}})(?<!'[a-z]?)(?:{pair_regex('')}[a-z]|{pair_regex(word_suffix)}{word_end})",
        decomposing=rf"[^\x00-\xff](?<=[{expanding}])",
    )


def _build_trie_regex(words: list[str]) -> str:
    """Build a regex from sorted words, nested by common prefix so that matching avoids a linear scan."""
    by_letter = groupby(words, key=lambda word: word[:1])
    branches = [
        letter and letter + _build_trie_regex([word[1:] for word in group])
        for letter, group in by_letter
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches) or '(?!)'})"
