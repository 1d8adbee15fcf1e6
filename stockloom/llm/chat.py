"""Split conversations into training windows within a token budget, using only DataFrame operations.

Prefix sums of token counts split a conversation into spans of whole turns. Each span becomes a window that starts
with the conversation's system turn and some preceding history. These repeated turns are context only: every
assistant message is covered by the loss mask in exactly one window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    url_decode,
    url_encode,
    when,
)

from stockloom.llm.steps import store
from stockloom.llm.token_bounds import token_bound
from stockloom.operators.joins import join_dimensions
from stockloom.operators.ordering import with_running_total
from stockloom.operators.reshape import union_by_name

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
MARKUP_TOKENS = 5

BUDGET_TOKENS = 2048
HISTORY_TOKENS = 256

# Conversations with more turns than this use distributed prefix sums. The threshold does not affect the result.
TASK_TURNS = 4096


def escape(text: Column) -> Column:
    r"""Escape control sequences: ``<|`` becomes ``<\|``, and already escaped sequences get another backslash."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_windows(
    conversations: DataFrame,
    budget: int = BUDGET_TOKENS,
    history: int = HISTORY_TOKENS,
    tokens: Column | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per training window.

    Each window has ``conv_id``, ``first_turn`` (the 1-based position of its first non-repeated turn), ``n_repeated``
    leading context turns, ``n_tokens``, the formatted ``text``, and ``loss_spans`` with a 0-based ``start`` and a
    ``length`` in code points. It repeats at most ``history`` tokens besides the system turn. Turns are never
    truncated: one that does not fit gets a window flagged ``over_budget``. ``is_last`` flags a conversation's final
    window.

    Token counts, including markup, come from ``token_bound``, so no unflagged window exceeds the budget under that
    tokenizer. To pack windows more tightly, pass each text's exact token count as ``tokens``.

    Null texts and roles are treated as empty, null turn numbers sort last, and ties are broken by role, then text.
    Duplicate rows are kept as separate turns, rows with a null ``conv_id`` form one conversation, other columns are
    ignored, and empty input returns no rows.
    """
    if budget < 1 or history < 0:
        raise ValueError(
            "The budget must be positive, and the history must not be negative."
        )
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    provided_tokens = (
        lit(None) if tokens is None else greatest(tokens, lit(0)) + MARKUP_TOKENS
    )
    turns = conversations.select(
        "conv_id", "turn", role, text, provided_tokens.cast("long").alias("tokens")
    )
    turns = turns.withColumn("talk", to_json(struct("conv_id")))

    def count_tokens(df: DataFrame) -> DataFrame:
        if tokens is not None:
            return df
        rendered = df.withColumn(
            "marked",
            concat(_turn_header(col("role")), escape(col("text")), lit(TURN_END)),
        )
        return rendered.withColumn(
            "tokens", token_bound(col("marked"), tokenizer_path).cast("long")
        ).drop("marked")

    long_convs = {
        "talk": store(
            turns.groupBy("talk")
            .agg(count("*").alias("size"))
            .where(col("size") > TASK_TURNS)
        )
    }
    if long_convs["talk"].isEmpty():
        summed_dfs = [_with_prefix_sums(count_tokens(turns))]
    else:
        with_size = join_dimensions(turns, optional=long_convs, spread_by="turn")
        is_long = col("size").isNotNull()
        summed_dfs = [
            _with_prefix_sums(count_tokens(with_size.where(~is_long))),
            _with_distributed_prefix_sums(count_tokens(with_size.where(is_long))),
        ]
    return _render_windows(
        union_by_name(
            _with_history(_spans(df, budget, history), budget, history)
            for df in summed_dfs
        ),
        budget,
    )


def parse_turns(windows: DataFrame) -> DataFrame:
    """Parse each window's text into its non-repeated ``turns`` (role and text) and the text of its ``loss`` spans."""

    def parse_turn(raw_turn: Column) -> Column:
        role = substring_index(raw_turn, "\n", 1)
        text = substr(
            raw_turn,
            F.length(role) + 2,
            F.length(raw_turn) - F.length(role) - 1 - len(TURN_END),
        )
        return struct(url_decode(role).alias("role"), unescape(text).alias("text"))

    raw_turns = F.filter(
        split("text", rf"\Q{TURN_START}\E"), lambda _, index: index > col("n_repeated")
    )
    targets = transform(
        "loss_spans",
        lambda span: unescape(substr("text", span["start"] + 1, span["length"])),
    )
    return windows.select(
        "conv_id",
        "first_turn",
        "is_last",
        transform(raw_turns, parse_turn).alias("turns"),
        array_join(targets, "").alias("loss"),
        F.length("text").alias("formatted_chars"),
    )


def _turn_header(role: Column) -> Column:
    return concat(lit(TURN_START), url_encode(role), lit("\n"))


def _turn_order() -> list[Column | str]:
    return [asc_nulls_last("turn"), "role", "text", "tokens"]


def _with_prefix_sums(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position``, running token total (``end``), and its conversation's ``system`` turn and ``size``.

    This is the only step that shuffles the texts: all later steps operate within a conversation.
    """
    conv_window = Window.partitionBy("conv_id").orderBy(*_turn_order())
    running_window = conv_window.rowsBetween(Window.unboundedPreceding, 0)
    first_message = first(struct("role", "text", "tokens")).over(running_window)
    return turns.withColumns(
        {
            "position": row_number().over(running_window).cast("long"),
            "end": F.sum("tokens").over(running_window),
            "system": when(first_message["role"] == "system", first_message),
            "size": count("*").over(
                conv_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )


def _with_distributed_prefix_sums(turns: DataFrame) -> DataFrame:
    """Add prefix sums like ``_with_prefix_sums``, for conversations too long for a single task.

    Computes a global running total, then subtracts each conversation's starting offset.
    """
    summed = store(
        with_running_total(
            store(turns), ["talk", *_turn_order()], "tokens", "end", position="position"
        )
    )
    system_turn = when(col("role") == "system", struct("role", "text", "tokens"))
    offsets = summed.groupBy("talk").agg(
        (F.min("position") - 1).alias("turns_before"),
        F.min(col("end") - col("tokens")).alias("tokens_before"),
        min_by(system_turn, "position").alias("system"),
    )
    rebased = {
        "position": col("position") - col("turns_before"),
        "end": col("end") - col("tokens_before"),
    }
    return join_dimensions(
        summed, required={"talk": store(offsets)}, spread_by="position"
    ).withColumns(rebased)


def _remaining_budget(budget: int) -> Column:
    """Return the token budget left after the system turn, for windows after the first."""
    return greatest(budget - coalesce("system.tokens", lit(0)), lit(1))


def _spans(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Group turns into spans by bucketing their end token offsets.

    The first bucket covers the full budget; later ones reserve space for history. A turn that starts before its bucket
    consumes that space, and becomes its own span if it needs more.
    """
    capacity = _remaining_budget(budget)
    stride = capacity - least(lit(history), floor(capacity / 2))
    bucket = greatest(ceil((col("end") - budget) / stride), lit(0))
    start = col("end") - col("tokens")
    needs_own_span = (bucket > 0) & (budget + bucket * stride - start > capacity)
    turn = struct(
        "position",
        start.alias("start"),
        "end",
        struct("role", "text", "tokens").alias("message"),
    )
    return turns.groupBy("conv_id", "size", bucket, needs_own_span).agg(
        F.min("position").alias("first_turn"),
        first("system").alias("system"),
        sort_array(collect_list(turn)).alias("turns"),
    )


def _with_history(spans: DataFrame, budget: int, history: int) -> DataFrame:
    """Return each span's ``own`` messages and ``repeated`` context: the system turn and the previous span's tail."""
    last = element_at("turns", -1)
    tail = F.filter(
        "turns",
        lambda turn: turn["start"]
        >= greatest(last["end"] - history, col("system.tokens")),
    )

    def make_entry(
        first_turn: Column, own_turns: Column, history_turns: Column
    ) -> Column:
        return struct(
            first_turn.alias("first_turn"),
            own_turns.alias("own"),
            history_turns.alias("earlier"),
        )

    null = lit(None)
    entries = array(
        make_entry(col("first_turn"), col("turns"), null),
        make_entry(last["position"] + 1, null, tail),
    )
    merged = (
        spans.select("conv_id", "size", "system", inline(entries))
        .groupBy("conv_id", "size", "first_turn")
        .agg(
            *[
                first(name, ignorenulls=True).alias(name)
                for name in ("system", "own", "earlier")
            ]
        )
        .where(col("own").isNotNull())
    )
    overlap = F.filter(
        "earlier",
        lambda turn: turn["start"]
        >= element_at("own", -1)["end"] - _remaining_budget(budget),
    )
    context = concat(
        array_compact(array("system")), coalesce(overlap["message"], array())
    )
    return merged.select(
        "conv_id",
        "first_turn",
        (element_at("own", -1)["position"] == col("size")).alias("is_last"),
        when(col("first_turn") > 1, context).otherwise(array()).alias("repeated"),
        col("own.message").alias("own"),
    )


def _render_windows(windows: DataFrame, budget: int) -> DataFrame:
    def render_turn(message: Column, index: Column) -> Column:
        return struct(
            _turn_header(message["role"]).alias("head"),
            escape(message["text"]).alias("body"),
            ((message["role"] == "assistant") & (index >= size("repeated"))).alias(
                "is_target"
            ),
            message["tokens"].alias("tokens"),
        )

    def update_mask(acc: Column, turn: Column) -> Column:
        start = acc["chars"] + F.length(turn["head"])
        length = F.length(turn["body"]).cast("long")
        span = struct(start.alias("start"), length.alias("length"))
        spans = when(turn["is_target"], array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(
            (start + length + len(TURN_END)).alias("chars"), spans.alias("spans")
        )

    no_spans = array().cast("array<struct<start: long, length: long>>")
    mask = aggregate(
        "marked",
        struct(lit(0).cast("long").alias("chars"), no_spans.alias("spans")),
        update_mask,
    )
    text = array_join(
        transform(
            "marked", lambda turn: concat(turn["head"], turn["body"], lit(TURN_END))
        ),
        "",
    )
    n_tokens = aggregate(
        "marked.tokens", lit(0).cast("long"), lambda acc, tokens: acc + tokens
    )
    return windows.withColumn(
        "marked", transform(concat("repeated", "own"), render_turn)
    ).select(
        "conv_id",
        "first_turn",
        "is_last",
        size("repeated").alias("n_repeated"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget).alias("over_budget"),
        text.alias("text"),
        mask["spans"].alias("loss_spans"),
    )
