"""Exact string similarity self-join that uses blocking to avoid a cross join.

Two strings of given lengths meet the threshold only if deleting a known number of characters from each
makes them equal. If the longer string is split into (total deletions + 1) segments, at least one segment
must appear unchanged in the shorter string, at one of a few offsets (Li, Deng, Wang and Feng, "Pass-Join",
PVLDB 2011). Strings are therefore compared only within blocks keyed by both lengths and such a segment.

A frequent word can cause a skewed block. Removing the shared segment from both strings leaves the same
problem on shorter strings, so oversized blocks are split recursively. Blocks that remain oversized are
tiled across separate tasks. No step introduces false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bitwise_not,
    call_function,
    ceil,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    overlay,
    sequence,
    shiftleft,
    shiftright,
    split,
    substring,
    when,
    xxhash64,
)

from stockloom.functions.text import similarity_score
from stockloom.operators.joins import join_dimensions, tiled_join
from stockloom.operators.reshape import union_by_name
from stockloom.session import shuffle_partitions
from stockloom.sources.scratch import materialize

MAX_SPLITS = 4
COMPARISONS_PER_SHUFFLED_ROW = 32
MAX_BLOCK_ENTRIES = 100_000
TEXTS_PER_TILE = 2000

_TILES = ("left_tiles", "right_tiles")
_TALLIES = ("tally_0", "tally_1")
_OTHER_TALLIES = ("other_tally_0", "other_tally_1")


def find_similar_pairs(
    df: DataFrame, column: str, threshold: int = 90, max_length_gap: int | None = None
) -> DataFrame:
    """Find all pairs of distinct non-empty strings whose ``similarity_score`` is at least ``threshold``.

    Returns ``text_a``, ``text_b`` and ``score``, with ``text_a`` first in code point order.
    """
    if not 0 < threshold <= 100:
        raise ValueError("The threshold must be above 0 and at most 100.")
    # Each string explodes into many entries, so even a single-file input may need many partitions.
    num_partitions = min(
        df.count() // TEXTS_PER_TILE + 2, shuffle_partitions(df.sparkSession)
    )
    distinct_texts = (
        df.select(col(column).alias("text"))
        .distinct()
        .repartition(num_partitions, "text")
    )
    entries = _refine_blocks(
        _block_by_length(distinct_texts, threshold, max_length_gap)
    )

    shorter_entries = entries.where(~col("is_longer")).select(
        "block", "text", *_TALLIES, *_TILES
    )
    shorter_entries = shorter_entries.toDF("block", "other", *_OTHER_TALLIES, *_TILES)
    return (
        tiled_join(
            entries.where("is_longer"),
            shorter_entries,
            "block",
            "text",
            "other",
            num_partitions,
        )
        .where(_is_candidate_pair(max_length_gap))
        .groupBy(
            least("text", "other").alias("text_a"),
            greatest("text", "other").alias("text_b"),
        )
        .agg(F.max(_total_deletions()).alias("drops"))
        .where(
            call_function("levenshtein", col("text_a"), col("text_b"), col("drops"))
            >= 0
        )
        .select(
            "text_a",
            "text_b",
            similarity_score(col("text_a"), col("text_b")).alias("score"),
        )
        .where(col("score") >= threshold)
    )


def _block_by_length(
    texts: DataFrame, threshold: int, max_length_gap: int | None
) -> DataFrame:
    """Emit one entry per string and candidate match length. Its own length gets one entry per join side."""
    length = F.length("text").cast("long")
    min_length = ceil(length * threshold / (200 - threshold))
    max_length = floor(length * (200 - threshold) / threshold)
    if max_length_gap is not None:
        min_length = greatest(min_length, length - max_length_gap)
        max_length = least(max_length, length + max_length_gap)
    match_lengths = when(col("is_longer"), sequence(min_length, length)).otherwise(
        sequence(length, max_length)
    )

    long_length = greatest(length, "partner")
    short_length = least(length, "partner")
    min_common_length = ceil((long_length + short_length) * threshold / 200)
    return (
        texts.where(length > 0)
        .withColumns(
            {
                name: _char_count_bitmap(col("text"), index)
                for index, name in enumerate(_TALLIES)
            }
        )
        .withColumn("is_longer", explode(lit([True, False])))
        .withColumn("partner", explode(match_lengths))
        .select(
            "text",
            *_TALLIES,
            "is_longer",
            (long_length - min_common_length).cast("int").alias("long_drops"),
            (short_length - min_common_length).cast("int").alias("short_drops"),
            xxhash64(long_length, short_length).alias("block"),
            col("text").alias("rest"),
        )
        .where(_total_deletions() > 0)
    )


def _refine_blocks(entries: DataFrame) -> DataFrame:
    """Split oversized blocks up to ``MAX_SPLITS`` times, and add each block's tile counts to its entries."""
    single_tile = dict.fromkeys(_TILES, lit(1))
    is_oversized = col("left_tiles").isNotNull()
    refined_dfs = []
    for num_splits in range(MAX_SPLITS + 1):
        entries = materialize(entries)
        oversized_blocks = materialize(_find_oversized_blocks(entries))
        if oversized_blocks.isEmpty():
            refined_dfs.append(entries.withColumns(single_tile))
            break
        flagged_entries = join_dimensions(
            entries, optional={"block": oversized_blocks}, spread_by="text"
        )
        refined_dfs.append(
            flagged_entries.where(~is_oversized).withColumns(single_tile)
        )
        if num_splits < MAX_SPLITS:
            entries = _split_blocks(flagged_entries.where(is_oversized).drop(*_TILES))
        else:
            refined_dfs.append(flagged_entries.where(is_oversized))
    return union_by_name(refined_dfs).drop("rest")


def _find_oversized_blocks(entries: DataFrame) -> DataFrame:
    """Return blocks that are too large for one task or cheaper to split than to compare, with tile counts."""
    num_offsets = (col("long_drops") + 1) * (col("short_drops") + 1)
    block_sizes = entries.groupBy("block").agg(
        count_if("is_longer").alias("longer"),
        count_if(~col("is_longer")).alias("shorter"),
        F.sum(
            when(col("is_longer"), _total_deletions() + 1).otherwise(num_offsets)
        ).alias("rows_if_split"),
    )
    num_longer = col("longer")
    num_shorter = col("shorter")
    is_split_cheaper = (
        num_longer.cast("double") * num_shorter
        > col("rows_if_split") * COMPARISONS_PER_SHUFFLED_ROW
    )
    oversized_blocks = block_sizes.where(
        is_split_cheaper | (num_longer + num_shorter > MAX_BLOCK_ENTRIES)
    )
    tile_counts = [
        ceil(size / TEXTS_PER_TILE).alias(name)
        for size, name in zip((num_longer, num_shorter), _TILES)
    ]
    return oversized_blocks.select("block", *tile_counts)


def _split_blocks(entries: DataFrame) -> DataFrame:
    """Explode each entry into one sub-block per segment that it could share with a match.

    At least one unchanged segment is preceded by exactly as many deletions as segments. Deletions in the
    longer string shift it left and those in the shorter shift it right, so only a few offsets need checking.
    """
    segment = col("piece")
    long_deletions = col("long_drops")
    short_deletions = col("short_drops")
    min_shift = segment - 2 * least(segment, long_deletions)
    max_shift = 2 * least(segment, short_deletions) - segment
    shifts = when(col("is_longer"), lit([0])).otherwise(
        sequence(min_shift, max_shift, lit(2))
    )

    long_length = F.length("rest") + when(col("is_longer"), 0).otherwise(
        long_deletions - short_deletions
    )
    begin, end = (
        floor(i * long_length.cast("long") / (_total_deletions() + 1))
        for i in (segment, segment + 1)
    )
    start, width = col("start"), col("width")
    return (
        entries.withColumn("piece", explode(sequence(lit(0), _total_deletions())))
        .withColumn("shift", explode(shifts))
        .withColumns(
            {
                "start": (begin + col("shift") + 1).cast("int"),
                "width": (end - begin).cast("int"),
            }
        )
        .where(start >= 1)
        .withColumns(
            {
                "block": xxhash64("block", segment, substring("rest", start, width)),
                "rest": overlay("rest", lit(""), start, width),
            }
        )
        .select(*entries.columns)
    )


def _is_candidate_pair(max_length_gap: int | None) -> Column:
    """Return a cheap prefilter with no false negatives. Only the distinct pairs that pass are scored."""
    text, other = col("text"), col("other")
    length_gap = F.length(text) - F.length(other)
    return (
        (_count_unmatched_bits(_TALLIES, _OTHER_TALLIES) <= col("long_drops"))
        & (_count_unmatched_bits(_OTHER_TALLIES, _TALLIES) <= col("short_drops"))
        & ((length_gap > 0) | (text < other))
        & (lit(True) if max_length_gap is None else F.abs(length_gap) <= max_length_gap)
    )


def _total_deletions() -> Column:
    return col("long_drops") + col("short_drops")


def _char_count_bitmap(text: Column, bitmap_index: int) -> Column:
    """Encode counts for 16 of 32 character buckets, with one bit for each of a bucket's first four occurrences."""

    def add_char(bitmap: Column, char: Column) -> Column:
        bucket = F.ascii(char) % 32
        low_bit, mask = (
            call_function("shiftleft", lit(bits).cast("long"), bucket % 16 * 4)
            for bits in (1, 15)
        )
        bucket_bits = shiftleft(bitmap, 1).bitwiseOR(low_bit).bitwiseAND(mask)
        return when(
            shiftright(bucket, 4) == bitmap_index, bitmap.bitwiseOR(bucket_bits)
        ).otherwise(bitmap)

    return aggregate(split(text, ""), lit(0).cast("long"), add_char)


def _count_unmatched_bits(
    bitmap_cols: Sequence[str], other_cols: Sequence[str]
) -> Column:
    """Count the bits set only in the first string's bitmaps. Each requires a deletion from that string."""
    unmatched = (
        col(bitmap).bitwiseAND(bitwise_not(other))
        for bitmap, other in zip(bitmap_cols, other_cols)
    )
    return sum(map(bit_count, unmatched))
