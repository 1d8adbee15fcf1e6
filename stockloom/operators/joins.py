"""Joins that keep partitions balanced when join keys are skewed."""

import math
import re
from collections import defaultdict
from collections.abc import Container, Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    inline,
    inline_outer,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, StringType, StructType

from stockloom.session import run_in_parallel, shuffle_partitions, get_task_count
from stockloom.sources.filesystem import SharedPath

# Approximate ratio of row size to file size. The broadcast threshold is expressed in compressed file bytes.
FILE_COMPRESSION = 4

# Skip measuring a dimension whose files exceed this multiple of the broadcast threshold.
MAX_MEASURED_THRESHOLDS = 32

# A key is hot if it exceeds this share of an average task's rows. It is salted into buckets of that size.
HOT_KEY_TASK_SHARE = 0.25
HOT_KEY_SAMPLE = 0.01
MIN_HOT_KEY_SIGHTINGS = 3

# Sorting this many full-width fact rows takes a few hundred megabytes.
FACTS_PER_TASK = 400_000

_SALT = "_salt"
_BLOCK = "_block"
_IS_FACT = "_is_fact"

# Cached sizes act as table statistics. An entry is valid while the plan and its input files are unchanged.
MAX_REMEMBERED_SIZES = 1000
_size_cache: dict[tuple, int] = {}


def join_dimensions(
    facts: DataFrame,
    *,
    required: Mapping[str, DataFrame] | None = None,
    optional: Mapping[str, DataFrame] | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Add dimension columns to ``facts``. Each mapping is from a join key to a dimension that is unique on that key.

    ``required`` dimensions are inner joined, dropping unmatched facts; ``optional`` ones are left joined.

    A dimension within the session's broadcast threshold is broadcast. A larger one uses a shuffle join,
    in which hot keys, including null, are salted across tasks by a hash of ``spread_by``, which should
    differ from row to row. Unlike a random salt, a hash sends a row to the same partition when a failed
    task is retried. Omit ``spread_by`` for facts that are already aggregated by the join key, as they have
    no hot keys.
    """
    lookups = [(key, dimension, "inner") for key, dimension in (required or {}).items()]
    lookups += [(key, dimension, "left") for key, dimension in (optional or {}).items()]
    checks = {key: partial(_can_broadcast, dimension) for key, dimension, _ in lookups}
    broadcastable = run_in_parallel(facts.sparkSession, checks)
    hot = hot_keys(
        facts, [key for key, fits in broadcastable.items() if spread_by and not fits]
    )
    joined = facts
    for key, dimension, how in lookups:
        if broadcastable[key] is not None:
            # Spark estimates from file size, so it also needs a hint when the measured rows are too large to broadcast.
            dimension = dimension.hint("broadcast" if broadcastable[key] else "merge")
        if key in hot:
            joined = _salted_join(joined, dimension, key, how, hot[key], spread_by)
        else:
            joined = joined.join(dimension, key, how)
    return joined


def join_dimensions_wide(
    facts: DataFrame,
    *,
    required: Mapping[str, DataFrame],
    optional: Mapping[str, DataFrame],
    spread_by: str,
) -> DataFrame:
    """Like ``join_dimensions``, but shuffle wide, materialized facts at most once, however many dimensions are large.

    Facts are partitioned into bounded-size blocks by the key of the first large dimension, which should be the
    widest. Each block receives only the rows of the other large dimensions that match its keys. Small dimensions are
    broadcast last, so fact rows are never shuffled with dimension columns attached.
    """
    dimensions = {**required, **optional}
    fits = run_in_parallel(
        facts.sparkSession,
        {key: partial(fits_broadcast, dim) for key, dim in dimensions.items()},
    )
    large_dims = {key: dim for key, dim in dimensions.items() if not fits[key]}
    return join_dimensions(
        (
            _join_in_blocks(facts, large_dims, required, spread_by)
            if large_dims
            else facts
        ),
        required={key: dim for key, dim in required.items() if fits[key]},
        optional={key: dim for key, dim in optional.items() if fits[key]},
    )


def fits_broadcast(dimension: DataFrame) -> bool:
    """Return whether ``dimension`` is measured to be within the session's broadcast threshold."""
    return bool(_can_broadcast(dimension))


def hot_keys(
    facts: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> dict[str, dict]:
    """Return each key column's hot values and their salt counts, using one sampled pass for all columns.

    Struct and array values are represented by their hash. ``tasks`` defaults to the session's shuffle partitions.
    """
    hot = {key: {} for key in keys}
    if not keys:
        return hot
    max_salts = _pieces(facts, tasks)

    # Each struct populates one key column. Every row also emits an all-null struct, whose count is the sample size.
    def key_struct(column: str | None) -> Column:
        values = [when(lit(key == column), col(key)).alias(key) for key in keys]
        return struct(lit(column).alias("_column"), *values)

    sample = facts.select(
        *[_hot_key_expr(facts, key).alias(key) for key in keys]
    ).sample(fraction=HOT_KEY_SAMPLE, seed=1)
    counts = (
        sample.select(inline(array(*map(key_struct, [None, *keys]))))
        .groupBy("_column", *keys)
        .count()
    )
    top_counts = counts.orderBy(desc("count")).take(len(keys) * max_salts + 1)
    for row in top_counts:
        num_salts = math.ceil(max_salts * row["count"] / top_counts[0]["count"])
        if (
            row["_column"]
            and row[row["_column"]] is not None
            and num_salts > 1
            and row["count"] >= MIN_HOT_KEY_SIGHTINGS
        ):
            hot[row["_column"]][row[row["_column"]]] = num_salts
    return hot


def is_hot_key(
    facts: DataFrame, key: str, hot: Mapping[str, dict] | None = None
) -> Column:
    """Return whether a row's ``key`` is in the ``hot_keys`` of ``facts``, computed unless passed as ``hot``."""
    return _hot_key_expr(facts, key).isin(list((hot or hot_keys(facts, [key]))[key]))


def update_from(
    target: DataFrame, mapping: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Add or overwrite the non-key columns of ``mapping`` on ``target``. Unmatched rows get nulls in those columns."""
    update_cols = [name for name in mapping.columns if name != key]
    joined = join_dimensions(
        target.drop(*update_cols), optional={key: mapping}, spread_by=spread_by
    )
    return joined.select(*dict.fromkeys([*target.columns, *update_cols]))


def count_orphan_keys(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return each ``key`` with no matching dimension row, including null, and its ``count`` of fact rows."""
    return facts.groupBy(key).count().join(dimension.select(key), key, "left_anti")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on ``keys`` using null-safe equality."""
    renamed = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in renamed.items()
    ]
    return left.join(right.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str, tasks: int
) -> DataFrame:
    """Inner join on a many-to-many key, splitting each key's matches into a grid of tiles.

    Both sides must have their key's ``left_tiles`` and ``right_tiles`` counts. A row is hashed by id to one tile on its
    own side and replicated across all tiles of the other side, so each pair of rows is joined exactly once.
    """

    def hash_tile(row_id: str, tiles_col: str) -> Column:
        return pmod(xxhash64(row_id), col(tiles_col))

    def all_tiles(tiles_col: str) -> Column:
        return explode(sequence(lit(0), col(tiles_col).cast("long") - 1))

    join_keys = [key, "left_tiles", "right_tiles"]
    lhs = left.withColumns(
        {
            "left_tiles": hash_tile(left_id, "left_tiles"),
            "right_tiles": all_tiles("right_tiles"),
        }
    )
    rhs = right.withColumns(
        {
            "left_tiles": all_tiles("left_tiles"),
            "right_tiles": hash_tile(right_id, "right_tiles"),
        }
    )
    # The join output dominates the cost, so repartition explicitly to stop small partitions from being coalesced.
    return (
        lhs.repartition(tasks, *join_keys)
        .join(rhs.repartition(tasks, *join_keys), join_keys)
        .drop(*join_keys[1:])
    )


def _can_broadcast(dimension: DataFrame) -> bool | None:
    """Return whether the rows fit in a broadcast, or ``None`` if input files are absent or too large to measure.

    File size alone is unreliable, as repetitive strings can compress a thousandfold.
    """
    spark = dimension.sparkSession
    threshold = _parse_byte_size(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))
    file_bytes, file_stats = 0, {}
    for file in dimension.inputFiles():
        file_stats[file] = SharedPath(spark, unquote(file)).size_and_time()
        file_bytes += file_stats[file][0]
        if file_bytes > threshold * MAX_MEASURED_THRESHOLDS:
            return None
    if not file_bytes:
        return None
    key = (
        dimension.semanticHash(),
        tuple(dimension.dtypes),
        frozenset(file_stats.items()),
    )
    if (size := _size_cache.get(key)) is None:
        if len(_size_cache) >= MAX_REMEMBERED_SIZES:
            _size_cache.clear()
        size = _size_cache[key] = _estimate_row_bytes(
            dimension.coalesce(1) if file_bytes <= threshold else dimension
        )
    return size <= threshold * FILE_COMPRESSION


def _hot_key_expr(facts: DataFrame, key: str) -> Column:
    """Return the expression used to match hot keys.

    Nested values cannot be literals, so both sides of the join cast them to the fact key's type and hash them.
    """
    key_type = facts.select(key).schema[0].dataType
    if not isinstance(key_type, StructType | ArrayType):
        return col(key)
    return when(
        col(key).isNotNull(), xxhash64(col(key).try_cast(key_type.toNullable()))
    )


def _pieces(facts: DataFrame, tasks: int | None) -> int:
    return math.ceil(
        (tasks or shuffle_partitions(facts.sparkSession)) / HOT_KEY_TASK_SHARE
    )


def _salt_count(
    facts: DataFrame, key: str, hot: Mapping, tasks: int | None = None
) -> Column:
    """Return the number of salt buckets for each row's key."""
    values_by_salt_count = defaultdict(list)
    for value, num_salts in hot.items():
        values_by_salt_count[1 << (num_salts - 1).bit_length()].append(value)
    count_expr = when(col(key).isNull(), _pieces(facts, tasks))
    for num_salts, values in values_by_salt_count.items():
        count_expr = count_expr.when(_hot_key_expr(facts, key).isin(values), num_salts)
    return count_expr.otherwise(1).cast("long")


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str,
    hot: Mapping,
    spread_by: str,
) -> DataFrame:
    num_salts = _salt_count(facts, key, hot)
    salted_facts = facts.withColumn(_SALT, pmod(xxhash64(spread_by), num_salts))
    replicated_dim = dimension.withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_dim, [key, _SALT], how).drop(_SALT)


def _join_in_blocks(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    required: Container[str],
    spread_by: str,
) -> DataFrame:
    """Co-partition fact and dimension rows by block, then match them with window functions to avoid more shuffles."""
    num_blocks = get_task_count(facts.sparkSession, facts.count(), FACTS_PER_TASK)
    lead_key = next(iter(dimensions))
    num_salts = least(
        _salt_count(
            facts,
            lead_key,
            hot_keys(facts, [lead_key], num_blocks)[lead_key],
            num_blocks,
        ),
        lit(num_blocks),
    )
    base_block = pmod(
        xxhash64(col(lead_key).try_cast(facts.schema[lead_key].dataType)),
        lit(num_blocks),
    )
    salted = facts.withColumn(
        _BLOCK,
        ((base_block + pmod(xxhash64(spread_by), num_salts)) % num_blocks).cast("int"),
    )

    combined = salted.withColumn(_IS_FACT, lit(True))
    for key, dimension in dimensions.items():
        payload = struct(*[name for name in dimension.columns if name != key])
        dim_rows = dimension.where(col(key).isNotNull()).select(
            key, payload.alias(f"_of_{key}")
        )
        if key == lead_key:
            dim_rows = dim_rows.withColumn(
                _BLOCK, sequence(base_block, base_block + num_salts - 1)
            )
        else:
            dim_rows = dim_rows.hint("merge").join(
                salted.groupBy(key).agg(collect_set(_BLOCK).alias(_BLOCK)), key
            )
        replicated = dim_rows.withColumn(_BLOCK, explode(_BLOCK)).withColumn(
            _BLOCK, (col(_BLOCK) % num_blocks).cast("int")
        )
        combined = combined.unionByName(replicated, allowMissingColumns=True)

    # Process the leading key last so that the output is clustered by it, which compresses best.
    combined = combined.repartitionById(num_blocks, _BLOCK)
    pending_keys = list(dimensions)
    while pending_keys:
        key = pending_keys.pop()
        payload_col = f"_of_{key}"
        unpack = inline if key in required else inline_outer
        combined = combined.withColumn(
            payload_col, collect_list(payload_col).over(Window.partitionBy(key, _BLOCK))
        )
        is_needed = coalesce(
            _IS_FACT, *[when(col(f"_of_{k}").isNotNull(), True) for k in pending_keys]
        )
        matches = when(col(_IS_FACT), col(payload_col)).otherwise(array(lit(None)))
        combined = (
            combined.where(is_needed).select("*", unpack(matches)).drop(payload_col)
        )
    return combined.drop(_BLOCK, _IS_FACT)


def _estimate_row_bytes(rows: DataFrame) -> int:
    """Estimate the uncompressed size of ``rows``: 8 bytes per field, plus string, binary and nested value lengths."""
    size_exprs = [str(8 * len(rows.columns))]
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"nvl(octet_length(`{field.name}`), 0L)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"nvl(octet_length(to_json(`{field.name}`)), 0L)")
    return rows.selectExpr(f"sum({' + '.join(size_exprs)})").collect()[0][0] or 0


def _parse_byte_size(setting: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
