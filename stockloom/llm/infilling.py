"""Fill-in-the-middle examples (Bavarian et al., 2022): split a text at two points and move the middle to the end.

Each task stores the unit boundaries of a batch of texts in one compressed set. Two rank queries give a text's unit
count, and two select queries give its split offsets. Python returns only those three values, and no shuffle is needed.
"""

from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    greatest,
    length,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from stockloom.llm.arrays import Lists, byte_slices
from stockloom.llm.boundary_set import BoundarySet
from stockloom.llm.steps import select_id_and_text

BATCH_BYTES = 4 << 20


class Sentinels(NamedTuple):
    """Sentinel tokens that mark the start of the prefix, suffix and middle segments."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def can_be_mistaken(self) -> bool:
        """Return whether a sentinel could falsely match inside another sentinel or across a sentinel's boundary."""
        pairs = product(self, repeat=2)
        has_overlap = any(
            right.startswith(left[offset:])
            for left, right in pairs
            for offset in range(1, len(left))
        )
        return has_overlap or any(
            left in right for left, right in permutations(self, 2)
        )


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


# Per-unit predicates that detect a boundary between two adjacent UTF-8 bytes. Words include trailing whitespace.
UNITS = {
    "line": lambda before, _: before == ord("\n"),
    "word": lambda before, after: _is_space(before) & ~_is_space(after),
    "character": lambda _, after: after & 0xC0 != 0x80,
}


def fill_in_middle(
    documents: DataFrame,
    unit: str = "line",
    percent: int = 100,
    suffix_first_percent: int = 50,
    seed: int = 7,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Build examples with ``doc_id``, unit count ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Both split points are sampled uniformly from the ``n + 1`` boundaries, so any segment may be empty. The form is
    ``psm`` (prefix, suffix, middle) or ``spm``. It is ``plain``, with unchanged text and null lengths, for rows outside
    the sampled ``percent``, null or empty texts, and texts that contain a sentinel. Texts are never truncated.

    Sampling uses a hash of the seed and the id, or the text if the id is null, so task retries and duplicate rows
    produce the same splits. Each input row yields one output row, extra columns are ignored, and empty input yields
    empty output.
    """
    if unit not in UNITS:
        raise ValueError(f"Unknown unit {unit!r}. Known units: {', '.join(UNITS)}.")
    if sentinels.can_be_mistaken():
        raise ValueError(
            "No sentinel may contain another or begin with the end of one."
        )

    def find_splits(
        texts: pa.Array, first_draw: pa.Array, second_draw: pa.Array
    ) -> pa.Array:
        random_draws = np.stack([first_draw.to_numpy(), second_draw.to_numpy()], axis=1)
        batch_results = [
            cut_offsets(texts[rows], random_draws[rows], unit)
            for rows in byte_slices(texts, BATCH_BYTES)
        ]
        return pa.StructArray.from_arrays(
            list(np.concatenate(batch_results).T), ["n", "low", "high"]
        )

    text = col("text")
    text_bytes = col("text").cast("binary")
    digest = sha2(
        concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), text)), 256
    )
    random_draws = [
        conv(substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]
    splits = arrow_udf(find_splits, "n long, low long, high long")(
        text_bytes, random_draws[0], random_draws[1]
    )
    low, high = col("cuts.low"), col("cuts.high")
    segment_spans = {
        "prefix": (lit(1), low),
        "middle": (low + 1, high - low),
        "suffix": (high + 1,),
    }
    is_plain = (
        (text == "")
        | greatest(*map(text.contains, sentinels))
        | (random_draws[2] % 100 >= percent)
    )
    form = (
        when(is_plain, "plain")
        .when(random_draws[3] % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    segmented = (
        select_id_and_text(documents)
        .withColumn("digest", digest)
        .withColumns({"cuts": splits, "form": form})
    )
    segmented = segmented.withColumns(
        {
            name: substr(text_bytes, *span).cast("string")
            for name, span in segment_spans.items()
        }
    )

    def concat_segments(*names: str) -> Column:
        return concat(
            *[
                column
                for name in names
                for column in (lit(getattr(sentinels, name)), col(name))
            ]
        )

    output = (
        when(col("form") == "psm", concat_segments("prefix", "suffix", "middle"))
        .when(col("form") == "spm", concat_segments("suffix", "prefix", "middle"))
        .otherwise(text)
    )
    is_split = col("form") != "plain"
    lengths = [
        when(is_split, length(name)).cast("long").alias(f"{name}_chars")
        for name in ("prefix", "middle")
    ]
    return segmented.select(
        "doc_id", "cuts.n", "form", *lengths, output.alias("output")
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the ``output`` of ``fill_in_middle``."""

    def extract_between(start_token: str, end_token: str) -> Column:
        return substring_index(substring_index(output, end_token, 1), start_token, -1)

    prefix, suffix, middle = sentinels
    middle_text = substring_index(output, middle, -1)
    return (
        when(
            form == "psm",
            concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == "spm",
            concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(output)
    )


def cut_offsets(texts: pa.Array, random_draws: np.ndarray, unit: str) -> np.ndarray:
    """Return each text's unit count and the two byte offsets selected by its ``random_draws``, lower offset first."""
    text_offsets, text_bytes = Lists.of_bytes(texts)
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[1:-1] = UNITS[unit](text_bytes[:-1], text_bytes[1:])
    is_boundary[text_offsets] = True
    boundaries = BoundarySet.of(is_boundary)

    ranks = boundaries.rank(text_offsets)
    unit_counts = np.diff(ranks)[:, None]
    split_ranks = ranks[:-1, None] + np.sort(random_draws % (unit_counts + 1), axis=1)
    return np.hstack(
        [
            unit_counts,
            boundaries.select(split_ranks.ravel()).reshape(-1, 2)
            - text_offsets[:-1, None],
        ]
    )
