"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from stockloom.sources.scratch import create_local_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = "row key ids score kept flagged signals found position digest block group tokens id a.b".split()

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words mixed with English stop words."""
    rng = random.Random(seed)

    def make_word(index: int) -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = (
            rng.choice(["the", "of", "and", "with"])
            if index % 4 == 1
            else synthetic_word
        )
        return word + (".\n" if index % 36 == 35 else ". " if index % 12 == 11 else " ")

    return "".join(map(make_word, range(num_words))).strip()


EDGE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "It's HÉLLO, Wörld!! we'LL see: 3.14 'quoted' (a) 100%"),
    (5, "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>"),
    (6, "é ́ J̌ ΟΔΟΣ İstanbul ǅ ß ẞ ÿ × ª 日本語のテキスト 🙂👍🏽"),
    (7, "no break   next\u0085line wide　file\x1cunit nul\x00byte zero​width"),
    (8, generate_text(8, 30_000)),
    (9, "x" * 5_000),
    (10, generate_text(10, 120)),
    (10, generate_text(10, 120)),
    (11, generate_text(11, 60)),
    (11, generate_text(12, 60)),
    (None, generate_text(13, 80)),
    (None, None),
    (-4, generate_text(10, 120)),
    (2**62, "one"),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit(f"own {name}").alias(name) for name in CLASHING_COLUMNS]
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang])`` tuples and add ``CLASHING_COLUMNS``."""
    padded_rows = [
        (doc_id, text, lang[0] if lang else None, None, None)
        for doc_id, text, *lang in rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return with_clashing_columns(
        create_local_df(spark, padded_rows, schema).coalesce(2)
    )


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids
