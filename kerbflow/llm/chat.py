"""Splits conversations into training windows that fit a token budget.

Each turn is assigned to a fixed token range (a cell) based only on its cumulative token offset, so
a task aggregates one cell at a time regardless of conversation length. Texts are shuffled once;
only very long conversations need an extra shuffle to distribute them across tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.chat_template import ROLE_MARKERS, START_TOKEN, render_turn, unescape
from kerbflow.llm.prefix_sums import with_prefix_sum
from kerbflow.llm.text import total, word_count
from kerbflow.operators.joins import join_skewed
from kerbflow.session import materialize_counting

TokenCounter = Callable[[Column], Column]

_TURN_ORDER = ["turn", "role", "text"]
_PART_KEY = ["conv_id", "part"]
_POSITION_COLUMNS = ["before", "system", "system_tokens"]

_TURNS_PER_BLOCK = 1024
# A block with more rows than this is split by turn, role and text prefix.
_CROWDED_BLOCK = 20_000
_LEADING_CHARS = 4
_MAX_TURN = 2**63 - 1
_START_TOKENS = 1
_MARKER_TOKENS = 2


def estimate_tokens(text: Column) -> Column:
    """Estimate one token per run of 1-4 letters or digits and per other non-space character."""
    return word_count(text, r"[\p{L}\p{N}]{1,4}|\S")


def _count_turn_tokens(
    role: Column, text: Column, count_tokens: TokenCounter
) -> Column:
    role_tokens = F.when(role.isin(*ROLE_MARKERS), 0).otherwise(count_tokens(role) + 1)
    return count_tokens(text) + _MARKER_TOKENS + role_tokens


def _with_block(turns: DataFrame) -> DataFrame:
    """Add a ``block`` key that sorts in conversation order, even with duplicate turn numbers."""
    key = ["conv_id", "range_no"]
    turns = turns.withColumn("range_no", F.floor(F.col("turn") / _TURNS_PER_BLOCK))
    oversized = turns.groupBy(key).count().filter(F.col("count") > _CROWDED_BLOCK)
    oversized, n_oversized = materialize_counting(
        oversized, "crowded-turns", F.lit(True)
    )
    split_key = F.struct("turn", "role", F.left("text", F.lit(_LEADING_CHARS)))
    block = F.struct("range_no", F.when(F.isnotnull("count"), split_key))
    # Spark optimizes away a join with a known-empty relation, which avoids shuffling the texts.
    joined = join_skewed(
        turns, oversized if n_oversized else oversized.limit(0), key, "left"
    )
    return joined.withColumn("block", block)


def _assign_cells(start: Column, capacity: Column, history: int) -> Column:
    """Return the cell of the turn at ``start``, plus the next cell if it may be history there.

    Offsets are relative to the end of the system turn. The first cell spans ``capacity`` tokens;
    later cells reserve ``history`` of those tokens for earlier turns.
    """

    def cell_index(position: Column) -> Column:
        return F.greatest(
            F.floor((position - history) / (capacity - history)), F.lit(0)
        )

    return F.sequence(cell_index(start), cell_index(start + history))


def _with_block_token_offsets(
    turns: DataFrame, count_tokens: TokenCounter
) -> DataFrame:
    """Add each turn's token offset (``before``) and its conversation's leading system turn."""
    turns = turns.withColumn(
        "tokens", _count_turn_tokens(F.col("role"), F.col("text"), count_tokens)
    )
    system_text = F.when(F.col("role") == "system", F.col("text")).alias("text")
    role = F.lit("system")
    text = F.col("opening.text")
    system_prompts = (
        turns.groupBy("conv_id")
        .agg(F.min(F.struct("turn", "role", system_text)).alias("opening"))
        .select(
            "conv_id",
            F.nvl2(text, render_turn(role, text), F.lit("")).alias("system"),
            F.nvl2(text, _count_turn_tokens(role, text, count_tokens), F.lit(0)).alias(
                "system_tokens"
            ),
        )
    )
    blocks = _with_block(turns)
    return with_prefix_sum(
        blocks, system_prompts, "conv_id", F.col("block"), _TURN_ORDER, "tokens"
    )


def _split_conversations(
    turns: DataFrame,
    capacity: Column,
    history: int,
    count_tokens: TokenCounter,
    part_turns: int,
) -> DataFrame:
    """Assign each turn a ``part`` and repartition so that one task formats each part.

    A conversation with at most ``part_turns`` turns has a single, null part. A longer one gets one
    part per cell, with the offsets and system turn precomputed in ``place`` because a task cannot
    derive them from its part alone.
    """
    turns = turns.select(
        "conv_id",
        F.coalesce("turn", F.lit(_MAX_TURN)).alias("turn"),
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
    )
    long_ids = (
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > part_turns)
        .drop("count")
    )
    long_ids, n_long = materialize_counting(long_ids, "long-conversations", F.lit(True))
    long_ids = long_ids if n_long else long_ids.limit(0)
    with_offsets = _with_block_token_offsets(
        join_skewed(turns, long_ids, ["conv_id"], "left_semi"), count_tokens
    )
    cells = _assign_cells(F.col("before") - F.col("system_tokens"), capacity, history)
    split_df = with_offsets.select(
        *turns.columns,
        F.struct(*_POSITION_COLUMNS).alias("place"),
        F.explode(cells).alias("part"),
    )
    unsplit_df = join_skewed(turns, long_ids, ["conv_id"], "left_anti")
    return unsplit_df.unionByName(split_df, allowMissingColumns=True).repartition(
        *_PART_KEY
    )


def _with_token_offsets(parts: DataFrame, count_tokens: TokenCounter) -> DataFrame:
    """Add ``tokens`` and the ``_POSITION_COLUMNS`` to each turn in ``parts``."""
    role = F.col("role")
    text = F.col("text")
    tokens = F.col("tokens")
    running_window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy(*_TURN_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def first_if_system(value: Column, default: str | int) -> Column:
        return F.first(F.when(role == "system", value).otherwise(default)).over(
            running_window
        )

    within_part = {
        "before": F.sum(tokens).over(running_window) - tokens,
        "system": first_if_system(render_turn(role, text), ""),
        "system_tokens": first_if_system(tokens, 0),
    }
    return parts.withColumn(
        "tokens", _count_turn_tokens(role, text, count_tokens)
    ).withColumns(
        {
            name: F.coalesce(F.col("place")[name], within_part[name])
            for name in _POSITION_COLUMNS
        }
    )


def _group_into_cells(turns: DataFrame, capacity: Column, history: int) -> DataFrame:
    """Collect the turns that start in each cell, preceded by their candidate history turns."""
    start = F.col("before") - F.col("system_tokens")
    part = F.col("part")
    cells = _assign_cells(start, capacity, history)
    turn = F.struct(
        start.alias("start"),
        (start + F.col("tokens")).alias("end"),
        (F.col("role") == "assistant").alias("is_target"),
        render_turn(F.col("role"), F.col("text")).alias("text"),
    )
    return (
        turns.withColumn("turn", turn)
        .withColumn("cell", F.explode(F.nvl2(part, F.array(part), cells)))
        .groupBy(*_PART_KEY, "cell", "system", "system_tokens")
        .agg(
            F.sort_array(F.collect_list("turn")).alias("turns"),
            F.min(F.when(F.col("cell") == cells[0], start)).alias("first_new"),
        )
        .filter(F.col("first_new").isNotNull())
    )


def _build_window_spans(cells: DataFrame, capacity: Column, history: int) -> DataFrame:
    """Return one row per window with its ``turns`` and the token ``span`` of the new ones.

    ``turns`` excludes the leading system turn. A cell yields one window, or two if its last turn
    would overflow ``capacity``.
    """

    def make_span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    first_new = F.greatest("first_new", F.lit(0))
    last_turn = F.element_at("turns", -1)
    overflows = (last_turn["end"] - first_new > capacity) & (
        last_turn["start"] > first_new
    )
    split_spans = F.array(
        make_span(first_new, last_turn["start"]),
        make_span(last_turn["start"], last_turn["end"]),
    )
    spans = F.when(overflows, split_spans).otherwise(
        F.array(make_span(first_new, last_turn["end"]))
    )
    start = F.col("span.start")
    end = F.col("span.end")
    history_start = F.least(
        start, F.greatest(start - history, end - capacity, F.lit(0))
    )
    return cells.withColumn("span", F.explode(spans)).withColumn(
        "turns",
        F.filter(
            "turns",
            lambda turn: (turn["start"] >= history_start) & (turn["end"] <= end),
        ),
    )


def _loss_spans(turns: Column, first_new: Column, offset: Column) -> Column:
    prefix_len, suffix_len = map(len, ROLE_MARKERS["assistant"])

    def make_state(position: Column, spans: Column) -> Column:
        return F.struct(position.alias("at"), spans.alias("spans"))

    def merge_turn(acc: Column, turn: Column) -> Column:
        position, spans = acc["at"], acc["spans"]
        end = position + F.length(turn["text"])
        span = F.struct(
            (position + prefix_len).alias("start"), (end - suffix_len).alias("end")
        )
        is_new_target = turn["is_target"] & (turn["start"] >= first_new)
        return make_state(
            end, F.when(is_new_target, F.array_append(spans, span)).otherwise(spans)
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(turns, make_state(offset, empty_spans), merge_turn)["spans"]


def format_conversations(
    turns: DataFrame,
    budget: int = 1024,
    history: int = 256,
    count_tokens: TokenCounter = estimate_tokens,
    part_turns: int = _TURNS_PER_BLOCK,
) -> DataFrame:
    """Build training windows from ``turns`` (``conv_id``, ``turn``, ``role`` and ``text``).

    A window's ``text`` contains the conversation's leading system turn, if any, up to ``history``
    tokens of earlier turns, and then new turns. Every turn is new in exactly one window; the first
    ``n_repeated`` turns of a window are repeated context. ``loss_spans`` are the code point ranges
    of the new assistant texts. ``first_token`` orders the windows within a conversation.

    Turns are never split. A window is ``over_budget`` (``n_tokens`` exceeds ``budget``) only if a
    single turn does not fit alongside the system turn or the system turn uses over half the budget.

    A conversation with more than ``part_turns`` turns is distributed across tasks; its windows are
    the same but have a non-null ``part``. If ``part`` is null, all of the conversation's windows
    are in one partition.

    Null roles and texts are treated as empty, a null ``turn`` sorts last, and rows with a null id
    form one conversation. Ties are broken by role, then text; duplicate rows count as separate
    turns. Other columns are ignored, and empty input produces no windows.
    """
    min_capacity = budget // 2
    if not 0 <= 2 * history <= min_capacity or not min_capacity:
        raise ValueError(
            "the budget must be at least 2, and history at most a quarter of it"
        )
    capacity = F.greatest(
        budget - _START_TOKENS - F.col("system_tokens"), F.lit(min_capacity)
    )
    parts = _split_conversations(turns, capacity, history, count_tokens, part_turns)
    windows = _build_window_spans(
        _group_into_cells(_with_token_offsets(parts, count_tokens), capacity, history),
        capacity,
        history,
    )
    window_turns = F.col("turns")
    first_new = F.col("span.start")
    prefix = F.concat(F.lit(START_TOKEN), "system")
    repeats_system = (F.col("system_tokens") > 0) & (first_new > 0)
    history_turns = F.filter(window_turns, lambda turn: turn["start"] < first_new)
    turn_tokens = total(
        F.transform(window_turns, lambda turn: turn["end"] - turn["start"])
    )
    return windows.select(
        *_PART_KEY,
        first_new.alias("first_token"),
        F.concat_ws("", prefix, window_turns["text"]).alias("text"),
        _loss_spans(window_turns, first_new, F.length(prefix)).alias("loss_spans"),
        (F.size(history_turns) + repeats_system.cast("int")).alias("n_repeated"),
        (_START_TOKENS + F.col("system_tokens") + turn_tokens).alias("n_tokens"),
    ).withColumn("over_budget", F.col("n_tokens") > budget)


def extract_target_texts(text: Column, loss_spans: Column) -> Column:
    """Extract the original, unescaped assistant texts covered by a window's loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substr(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )
