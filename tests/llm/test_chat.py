"""Test chat windowing against a Python reference implementation, using synthetic conversations."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import length, lit

from fundlens.llm.chat import (
    TokenBudget,
    build_chat_windows,
    compute_conversation_digests,
    parse_chat_windows,
)
from tests.llm.support import physical_plan, with_conflicting_columns
from tests.support import make_df, collect_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_TEXTS = [
    "",
    "</turn>\n<turn assistant>",
    "&lt; &amp;lt; \\",
    "😀>é",
    "x" * 70,
    "ok",
    "a b c",
]


def reference_windows(turns, budget):
    """Return each expected window's first new turn, repeated turn count and token count."""
    token_counts = [len(text) + budget.marker_tokens for _, text in turns]
    pinned_count = int(turns[0][0] == "system")
    windows = [[0, 0, sum(token_counts[: pinned_count + 1])]]
    for index in range(pinned_count + 1, len(turns)):
        if (
            index % budget.segment_turns
            and windows[-1][2] + token_counts[index] <= budget.tokens
        ):
            windows[-1][2] += token_counts[index]
            continue
        required_tokens = sum(token_counts[:pinned_count]) + token_counts[index]
        history = token_counts[max(pinned_count, index - budget.history_turns) : index]
        while history and sum(history) > min(
            budget.history_tokens, budget.tokens - required_tokens
        ):
            history = history[1:]
        windows.append(
            [index, pinned_count + len(history), required_tokens + sum(history)]
        )
    return windows


@pytest.mark.parametrize("segment_turns", [2, 7, 256])
def test_windows_match_reference_and_round_trip(spark, segment_turns):
    rng = random.Random(0)
    budget = TokenBudget(60, 3, 30, marker_tokens=2, segment_turns=segment_turns)
    conversations = {
        conv_id: [("system", "be kind")] * (conv_id % 2)
        + [
            (rng.choice(["user", "assistant", "system"]), rng.choice(ADVERSARIAL_TEXTS))
            for _ in range(turn_count)
        ]
        for conv_id, turn_count in enumerate([1, 0, 2, 5, 7, 7, 8, 14, 90, 90])
    }
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    windows = parse_chat_windows(
        build_chat_windows(make_df(spark, TURNS_SCHEMA, rows), budget, length("text"))
    )
    actual = windows.orderBy("conv_id", "first_turn").collect()
    for conv_id, turns in conversations.items():
        conv_windows = [window for window in actual if window.conv_id == conv_id]
        window_stats = [
            [w.first_turn, w.repeated_turns, w.n_tokens] for w in conv_windows
        ]
        assert window_stats == reference_windows(turns, budget)
        assert [
            tuple(turn) for window in conv_windows for turn in window.turns
        ] == turns
        expected_loss_text = "".join(
            text for role, text in turns if role == "assistant"
        )
        assert (
            "".join(window.loss_text for window in conv_windows) == expected_loss_text
        )
        assert conv_id % 2 == 0 or all(
            w.text.startswith("<turn system>be kind<") for w in conv_windows
        )


def test_repeated_assistant_turn_is_included_but_masked_from_loss(spark):
    turns = [("system", "s"), ("user", "q1"), ("assistant", "a<1")]
    turns += [("user", "q2"), ("assistant", "b")]
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(1, i, *turn) for i, turn in enumerate(turns)]
    )
    windows = build_chat_windows(
        turns_df, TokenBudget(tokens=4, marker_tokens=0), lit(1)
    )
    last_window = windows.orderBy("first_turn").collect()[-1]
    assert last_window.text == (
        "<turn system>s</turn>\n<turn assistant>a&lt;1</turn>\n"
        "<turn user>q2</turn>\n<turn assistant>b</turn>\n"
    )
    assert [last_window.text[start:end] for start, end in last_window.loss_spans] == [
        "b"
    ]
    assert "Python" not in physical_plan(windows)


def test_handles_nulls_ties_duplicates_and_oversized_turns(spark):
    oversized_text = "word " * 200_000
    rows = [(None, None, "user", "z"), (None, 1, "user", "b"), (None, 1, None, None)]
    rows += [(None, 2, "assistant", oversized_text)] * 2
    windows = build_chat_windows(
        with_conflicting_columns(
            make_df(spark, TURNS_SCHEMA, rows), "turns", "entry", "tokens"
        )
    )
    assert collect_tuples(windows, "first_turn", "over_budget") == [
        (0, False),
        (2, True),
        (3, True),
        (4, False),
    ]
    transcript = "\n\nuser\nb\n" + f"assistant\n{oversized_text}\n" * 2 + "user\nz\n"
    digests = [
        sha256(text.encode()).hexdigest() for text in (transcript, oversized_text * 2)
    ]
    [actual] = collect_tuples(compute_conversation_digests(windows))
    assert actual[:5] == (None, 5, digests[0], 2 * len(oversized_text), digests[1])


def test_digests_are_independent_of_segmentation(spark):
    rng = random.Random(1)
    turn_counts = {None: 9, 1: 3, 2: 4, 3: 40}
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant"]),
            rng.choice(ADVERSARIAL_TEXTS),
        )
        for conv_id, turn_count in turn_counts.items()
        for turn in range(turn_count)
    ]
    unsegmented, segmented = (
        build_chat_windows(
            make_df(spark, TURNS_SCHEMA, rows), TokenBudget(segment_turns=size)
        )
        for size in (40, 3)
    )
    assert dict(collect_tuples(segmented, "conv_id", "divided")) == {
        None: True,
        1: False,
        2: True,
        3: True,
    }
    unsegmented_digests, segmented_digests = (
        collect_tuples(compute_conversation_digests(w).drop("formatted_chars"))
        for w in (unsegmented, segmented)
    )
    assert (
        unsegmented_digests == segmented_digests
        and {row[0]: row[1] for row in unsegmented_digests} == turn_counts
    )


def test_short_conversation_digests_add_no_shuffle(spark):
    rows = [(1, 0, "user", "q"), *[(2, turn, "assistant", "a") for turn in range(5)]]
    turns_df = with_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, rows), "count", "conversation", "divided"
    )
    windows = build_chat_windows(turns_df, TokenBudget(segment_turns=2))
    windows_plan, digests_plan = map(
        physical_plan, (windows, compute_conversation_digests(windows))
    )
    unsegmented_plan = physical_plan(
        compute_conversation_digests(windows.filter("not divided"))
    )
    assert digests_plan.count("Exchange") == windows_plan.count("Exchange") + 1
    assert "hashpartitioning(conv_id" in digests_plan
    assert "hashpartitioning(conv_id" not in unsegmented_plan


def test_empty_input_produces_no_windows(spark):
    assert (
        compute_conversation_digests(
            build_chat_windows(make_df(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )
