"""Cutting conversations into training windows of bounded length, with built-in functions only."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    exists,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from creditmart.llm.arrays import indices, let, prefix_scan
from creditmart.llm.chat_template import BEGIN, TURN_END, escape, format_turn_header

# The tokens that the markers of one turn take.
MARKER_TOKENS = 4

LAST_BUCKET_ID = 2**63 - 1


def estimate_tokens(text: Column) -> Column:
    """A cautious count of tokens for when no tokenizer is at hand: one per three bytes."""
    return ceil(octet_length(text) / 3)


@dataclass(frozen=True)
class TokenBudget:
    """A window holds `max_tokens`, as counted by `count_tokens` and with the markers.

    It starts by repeating up to `history_turns` earlier turns, of `history_tokens` in all. A new
    window also starts every `segment_turns` turns, so that no task needs a whole conversation.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 512
    count_tokens: Callable[[Column], Column] = estimate_tokens

    def __post_init__(self):
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError("history_turns must lie between 0 and segment_turns")


def format_chats(
    turns: DataFrame, budget: TokenBudget = TokenBudget(), learn_turn_end: bool = False
) -> DataFrame:
    """The windows of each conversation, from rows of `conv_id`, `turn`, `role` and `text`.

    A window has its `conv_id`, the position `first_turn` of its first new turn, the formatted
    `text`, `n_tokens` and `over_budget`. Its first `n_repeated` turns stood in an earlier window:
    the opening system turn, if there is one, and the history. `loss_spans`, in code points, cover
    the text of each new assistant turn, and with `learn_turn_end` its end marker. So every answer
    is learned once. No turn is ever cut: one that cannot fit makes its window `over_budget`.

    Null roles and texts are empty. Turns are ordered by `turn` with nulls last, then by role and
    text; repeated rows are repeated turns. Rows without a `conv_id` are left out. Other columns
    are ignored, and no rows give no rows.
    """
    segments = _build_segments(_add_turn_positions(turns, budget), budget)
    system, body = col("system"), col("body")
    first = col("first")
    start = col("start")
    end = col("end")
    cut = segments.select(
        "conv_id",
        "system",
        "body",
        inline(_compute_window_bounds(system, body, budget)),
    )

    # The system turn is new only in the conversation's first window.
    opens = exists(system, lambda turn: turn["is_new"]) & (first == 0)
    windows = cut.select(
        "conv_id",
        when(opens, lit(0)).otherwise(get(body, first)["position"]).alias("first_turn"),
        when(opens, lit(0))
        .otherwise(F.size(system) + first - start)
        .alias("n_repeated"),
        concat(system, F.slice(body, start + 1, end - start)).alias("turns"),
    )
    n_tokens = _array_sum(col("turns.tokens"))
    return windows.select(
        "conv_id",
        "first_turn",
        "n_repeated",
        concat(lit(BEGIN), array_join("turns.written", "")).alias("text"),
        _compute_loss_spans(col("turns"), col("n_repeated"), learn_turn_end).alias(
            "loss_spans"
        ),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.max_tokens).alias("over_budget"),
    )


def _add_turn_positions(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Add each turn's `position` and the `length` of its conversation.

    Turns are ranked within slices of turn numbers, of which only the sizes meet.
    """
    sliced = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
        coalesce(floor(col("turn") / budget.segment_turns), lit(LAST_BUCKET_ID)).alias(
            "slice"
        ),
    )
    conversation = Window.partitionBy("conv_id")
    offsets = sliced.groupBy("conv_id", "slice").count()
    offsets = offsets.withColumns(
        {
            "offset": F.sum("count").over(conversation.orderBy("slice")) - col("count"),
            "length": F.sum("count").over(conversation),
        }
    )
    in_slice = Window.partitionBy("conv_id", "slice").orderBy("turn", "role", "text")
    return (
        sliced.withColumn("rank", row_number().over(in_slice))
        .join(offsets, ["conv_id", "slice"])
        .withColumn("position", col("offset") + col("rank") - 1)
    )


def _build_segments(numbered: DataFrame, budget: TokenBudget) -> DataFrame:
    """Per segment, the `system` turn or none, and a `body` of the history and its own turns."""
    size = budget.segment_turns
    position = col("position")
    is_system = (position == 0) & (col("role") == "system")
    own = floor(position / size)
    last = floor((col("length") - 1) / size)
    as_history = least(floor((position + budget.history_turns) / size), last)
    needed_in = sequence(own, when(is_system, last).otherwise(as_history))
    opening = format_turn_header(col("role"))
    turn = struct(
        position,
        (col("segment") == own).alias("is_new"),
        (col("role") == "assistant").alias("is_answer"),
        (budget.count_tokens(col("text")) + MARKER_TOKENS).cast("long").alias("tokens"),
        length(opening).alias("header_chars"),
        concat(opening, escape(col("text")), lit(TURN_END)).alias("written"),
    )
    return (
        numbered.withColumn("segment", explode(needed_in))
        .groupBy("conv_id", "segment")
        .agg(
            collect_list(when(is_system, turn)).alias("system"),
            sort_array(collect_list(when(~is_system, turn))).alias("body"),
        )
    )


def _compute_window_bounds(system: Column, body: Column, budget: TokenBudget) -> Column:
    """The windows of `body`: history from `start`, and new turns from `first` up to `end`."""
    room = budget.max_tokens - _array_sum(system["tokens"])

    def greedy(before: Column) -> Column:
        """`before[i]` is the number of tokens before turn `i`."""

        def fits(start: Column, last: Column) -> Column:
            return get(before, last + 1) - before[start] <= room

        def opened_at(first: Column) -> Column:
            starts = F.filter(
                sequence(greatest(first - budget.history_turns, lit(0)), first),
                lambda at: (before[first] - before[at] <= budget.history_tokens)
                & fits(at, first),
            )
            start = coalesce(array_min(starts), first)
            return array(struct(start.alias("start"), first.alias("first")))

        def place(windows: Column, turn: Column) -> Column:
            has_room = fits(element_at(windows, -1)["start"], turn)
            return when(has_room, windows).otherwise(concat(windows, opened_at(turn)))

        def from_turn(first: Column) -> Column:
            later = F.filter(indices(body), lambda at: at > first)
            opened = opened_at(first).cast("array<struct<start int, first int>>")
            return aggregate(
                later, opened, place, lambda windows: _add_window_ends(windows, body)
            )

        return let(F.size(F.filter(body, lambda turn: ~turn["is_new"])), from_turn)

    return let(array_prepend(prefix_scan(body["tokens"]), lit(0).cast("long")), greedy)


def _add_window_ends(windows: Column, body: Column) -> Column:
    def end(nth: Column) -> Column:
        return coalesce(get(windows, nth + 1)["first"], F.size(body))

    return transform(windows, lambda window, nth: window.withField("end", end(nth)))


def _compute_loss_spans(
    turns: Column, n_repeated: Column, learn_turn_end: bool
) -> Column:
    unlearned = len("\n" if learn_turn_end else TURN_END)

    def spans(bounds: Column) -> Column:
        answers = F.filter(
            indices(turns), lambda at: (at >= n_repeated) & turns[at]["is_answer"]
        )
        return transform(
            answers,
            lambda at: struct(
                (bounds[at] + turns[at]["header_chars"]).alias("start"),
                (bounds[at + 1] - unlearned).alias("end"),
            ),
        )

    lengths = transform(turns, lambda turn: length(turn["written"]))
    return let(prefix_scan(array_prepend(lengths, len(BEGIN))), spans)


def _array_sum(amounts: Column) -> Column:
    return aggregate(amounts, lit(0).cast("long"), lambda total, amount: total + amount)
