"""Tests for the chat template and token-budgeted windows. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from kerbflow.llm.chat import format_conversations, extract_target_texts
from kerbflow.llm.chat_template import parse_turns
from kerbflow.llm.corpus import TABLE_SCHEMAS
from kerbflow.llm.text import word_count
from tests.llm.support import random_text, table

TURN_SCHEMA = TABLE_SCHEMAS["conversations"]


def collect_windows(spark, rows, **options):
    windows = format_conversations(
        table(spark, rows, TURN_SCHEMA), count_tokens=word_count, **options
    )
    parsed_columns = {
        "turns": parse_turns(F.col("text")),
        "targets": extract_target_texts(F.col("text"), F.col("loss_spans")),
    }
    return (
        windows.withColumns(parsed_columns)
        .drop("part")
        .orderBy("conv_id", "first_token")
        .collect()
    )


def assistant_replies(turns):
    return [text for role, text in turns if role == "assistant"]


def new_turns(windows):
    return [
        tuple(turn) for window in windows for turn in window.turns[window.n_repeated :]
    ]


def test_later_windows_repeat_system_turn_and_mask_history(spark):
    turns = [("system", "be brief"), ("user", "q1 a b"), ("assistant", "r1")]
    turns += [("user", "q2 c d e f g h"), ("assistant", "r2")]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)]
    windows = collect_windows(spark, rows, budget=20, history=4)
    assert [(w.text, w.n_repeated, w.n_tokens, w.targets) for w in windows] == [
        ("<s>[SYS]be brief[/SYS][INST]q1 a b[/INST][REPLY]r1</s>", 0, 13, ["r1"]),
        ("<s>[SYS]be brief[/SYS][REPLY]r1</s>[INST]q2 c d e f g h[/INST]", 2, 17, []),
        ("<s>[SYS]be brief[/SYS][REPLY]r2</s>", 1, 8, ["r2"]),
    ]


@pytest.mark.parametrize("history", [0, 25])
def test_windows_cover_each_turn_once_within_token_budget(spark, history):
    rng = random.Random(history)
    lengths = [rng.choice([0, 1, 3, 8, 20, 45, 90, 130]) for _ in range(2500)]
    turns = [("system", "stay calm")]
    turns += [
        (("user", "assistant")[n % 2], random_text(n, size))
        for n, size in enumerate(lengths)
    ]
    rows = [(1, n - 40, *turn) for n, turn in enumerate(turns)]
    windows = collect_windows(spark, rows, budget=100, history=history)

    assert new_turns(windows) == turns
    assert [t for w in windows for t in w.targets] == assistant_replies(turns)
    turn_offset = 0
    for window in windows:
        token_counts = [len(turn.text.split()) + 2 for turn in window.turns]
        history_turns = [tuple(turn) for turn in window.turns[1 : window.n_repeated]]
        assert tuple(window.turns[0]) == turns[0]
        assert history_turns == turns[turn_offset - len(history_turns) : turn_offset]
        assert sum(token_counts[1 : window.n_repeated]) <= history
        assert window.n_tokens == 1 + sum(token_counts)
        assert window.over_budget == (window.n_tokens > 100)
        assert not window.over_budget or len(window.turns) == 2
        turn_offset += len(window.turns) - window.n_repeated
    assert any(window.n_repeated > 2 for window in windows) == bool(history)


def test_splitting_skewed_turn_numbers_preserves_windows(spark, monkeypatch):
    rows = [
        (None, n % 3, ("user", "assistant")[n % 2], random_text(n % 500, n % 9))
        for n in range(900)
    ]
    rows += [(1, n, "user", random_text(n, 3)) for n in range(5)]
    expected = collect_windows(spark, rows, budget=100, history=20)
    monkeypatch.setattr("kerbflow.llm.chat._CROWDED_BLOCK", 50)
    assert (
        collect_windows(spark, rows, budget=100, history=20, part_turns=10) == expected
    )


def test_partitioning_conversations_preserves_windows(spark):
    rng = random.Random(2)
    roles = ["system", "user", "assistant", None]
    rows = [
        (
            conv_id,
            rng.choice([n, n // 2, None]),
            rng.choice(roles),
            random_text(n, rng.randint(0, 70)),
        )
        for conv_id in [None, *range(30)]
        for n in range(rng.randint(1, 40))
    ]
    expected = collect_windows(spark, rows, budget=100, history=20)
    for part_turns in (0, 20):
        assert (
            collect_windows(spark, rows, budget=100, history=20, part_turns=part_turns)
            == expected
        )


def test_only_long_conversations_are_partitioned(spark):
    rows = [
        (conv_id, n, "user", random_text(n, 30))
        for conv_id in (5, 50)
        for n in range(conv_id)
    ]
    windows = format_conversations(
        table(spark, rows, TURN_SCHEMA), 100, 20, word_count, part_turns=5
    )
    part_counts = windows.groupBy("conv_id").agg(F.count_distinct("part"))
    assert sorted(map(tuple, part_counts.collect())) == [(5, 0), (50, 20)]


def test_special_tokens_in_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[TURN]",
        "<",
        "[",
        "\\",
        "/s>",
        "😀\n",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    roles = ["user", "assistant", "system"]
    turns = [
        (rng.choice([*roles, make_adversarial_text()]), make_adversarial_text())
        for _ in range(400)
    ]
    windows = collect_windows(
        spark, [(n // 4, n, *turn) for n, turn in enumerate(turns)]
    )
    assert new_turns(windows) == turns
    assert [t for w in windows for t in w.targets] == assistant_replies(turns)
    assert sum(w.text.count("[INST]") for w in windows) == sum(
        role == "user" for role, _ in turns
    )


def test_nulls_ties_and_oversized_turns_are_ordered_deterministically(spark):
    long_text = random_text("long", 50_000)
    rows = [
        (None, None, "assistant", None),
        (None, 3, None, "b"),
        (None, 3, "user", "a"),
    ]
    rows += [(1, 0, "system", "only")]
    rows += [
        (2, 0, "system", long_text),
        (2, 0, "system", long_text),
        (2, 1, "assistant", "ok"),
    ]
    windows = collect_windows(spark, rows)
    expected = [
        ("", "b"),
        ("user", "a"),
        ("assistant", ""),
        *(row[2:] for row in rows[3:]),
    ]
    assert new_turns(windows) == expected
    assert [window.over_budget for window in windows] == [False, False, True, True]


def test_handles_extra_columns_empty_input_and_invalid_history(spark):
    conflicting_columns = dict.fromkeys(
        ["tokens", "system", "cell", "before", "part", "n_tokens"], F.lit("x")
    )
    turns = table(spark, [(1, 0, "user", "hello there")], TURN_SCHEMA).withColumns(
        conflicting_columns
    )
    assert [window.n_tokens for window in format_conversations(turns).collect()] == [7]
    assert format_conversations(turns.limit(0)).count() == 0
    with pytest.raises(ValueError):
        format_conversations(turns, budget=100, history=26)
