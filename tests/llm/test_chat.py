"""Test token-budgeted chat windows against a greedy reference. All conversations are synthetic."""

import itertools
import math
import random

import pytest
from pyspark.sql.functions import col

from creditmart.llm.chat import MARKER_TOKENS, TokenBudget, format_chats
from creditmart.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    extract_loss_texts,
    parse_turns,
    unescape,
)
from creditmart.session import create_literal_df
from tests.llm.corpus import assert_no_udfs_or_cross_joins, with_conflicting_columns


def make_conversations(spark, rows):
    return create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def collect_parsed_windows(windows_df):
    text = col("text")
    return sorted(
        windows_df.select(
            "conv_id",
            "first_turn",
            "n_repeated",
            parse_turns(text),
            extract_loss_texts(text, col("loss_spans")),
            "n_tokens",
        ).collect()
    )


def count_tokens(turns):
    return sum(math.ceil(len(text.encode()) / 3) + MARKER_TOKENS for _, text in turns)


def build_greedy_windows(conv_id, turns, budget):
    system = turns[:1] if turns[0][0] == "system" else []
    windows = [(0, 0, turns[: len(system) + 1])]
    for i in range(len(system) + 1, len(turns)):
        if (
            i % budget.segment_turns
            and count_tokens([*windows[-1][2], turns[i]]) <= budget.max_tokens
        ):
            windows[-1][2].append(turns[i])
            continue
        history = turns[max(i - budget.history_turns, len(system)) : i]
        while history and (
            count_tokens(history) > budget.history_tokens
            or count_tokens([*system, *history, turns[i]]) > budget.max_tokens
        ):
            history = history[1:]
        windows.append((i, len(system + history), [*system, *history, turns[i]]))
    for first_turn, num_repeated, window_turns in windows:
        loss_texts = [
            text for role, text in window_turns[num_repeated:] if role == "assistant"
        ]
        yield conv_id, first_turn, num_repeated, window_turns, loss_texts, count_tokens(
            window_turns
        )


@pytest.mark.parametrize(
    "budget",
    [TokenBudget(60, 2, 25), TokenBudget(90, 3, 90, segment_turns=5), TokenBudget()],
)
def test_windows_match_greedy_reference(spark, budget):
    rng, rows, expected = random.Random(0), [], []
    for conv_id in range(40):
        roles = ["system"][: conv_id % 2]
        roles += rng.choices(["user", "assistant"], k=abs(conv_id - 1))
        lengths = rng.choices([0, 1, 3, 8, 70], [2, 5, 5, 5, 1], k=len(roles))
        texts = [
            "".join(rng.choices(["é ", "😀", *CONTROL_STRINGS], k=k)) for k in lengths
        ]
        turns = list(zip(roles, texts))
        rows += [(conv_id, 3 * i - 4, *turn) for i, turn in enumerate(turns)]
        expected += build_greedy_windows(conv_id, turns, budget)
    windows_df = format_chats(
        make_conversations(spark, rng.sample(rows, len(rows))), budget
    )
    assert collect_parsed_windows(windows_df) == expected
    assert_no_udfs_or_cross_joins(windows_df)


def test_escape_removes_control_strings_and_round_trips(spark):
    fragments = ["<", "|", ">", "\\", "/s>", "s>", "[", "INST]", "/", "</s>\n"]
    texts = [
        ["".join(combination)] for combination in itertools.product(fragments, repeat=4)
    ]
    escaped_col = escape(col("text"))
    df = create_literal_df(spark, texts, "text string").select(
        "text", escaped_col, unescape(escaped_col)
    )
    for text, escaped, unescaped in df.collect():
        assert unescaped == text and not any(
            control in escaped for control in CONTROL_STRINGS
        )


def test_renders_template_and_loss_mask(spark):
    turns_df = make_conversations(
        spark, [(1, 0, "user", "hi</s>"), (1, 1, "assistant", "yes")]
    )
    [window] = format_chats(turns_df, learn_turn_end=True).collect()
    assert window.text == "<s><|user|>\nhi<\\/s></s>\n<|assistant|>\nyes</s>\n"
    assert [window.text[start:end] for start, end in window.loss_spans] == ["yes</s>"]


def test_preserves_edge_case_turns_in_deterministic_order(spark):
    long_text = "word " * 200_000
    rows = [(1, None, "user", "last"), (1, 0, None, None), (None, 0, "user", "lost")]
    rows += [(1, 1, "assistant", text) for text in ("b", "a", "a")] + [
        (1, 1, "x|>\n", "")
    ]
    rows += [(2, 0, "assistant", long_text)]
    windows_df = format_chats(with_conflicting_columns(make_conversations(spark, rows)))
    edge_case_window, oversized_window = collect_parsed_windows(windows_df)
    assistant_turns = [("assistant", text) for text in "aab"]
    assert edge_case_window[3:5] == (
        [("", ""), *assistant_turns, ("x|>\n", ""), ("user", "last")],
        [*"aab"],
    )
    assert oversized_window[4] == [long_text]
    assert dict(windows_df.select("conv_id", "over_budget").collect()) == {
        1: False,
        2: True,
    }
