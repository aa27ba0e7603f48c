"""Tests for snapshot deduplication and chat rendering. All turns are synthetic."""

import random

from tests.comparing import to_sorted_tuples
from tests.llm.corpora import with_conflicting_columns
from turnwise.llm.chat_snapshots import render_maximal_conversations


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def render_chat(chat) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in chat)


def test_keeps_only_maximal_conversations(spark):
    rng = random.Random(2)
    choices = [(role, text) for role in ("user", "assistant") for text in ("a", "é😀")]
    chats = [rng.choices(choices, k=rng.randint(1, 4)) for _ in range(200)]
    rows = [
        (conv_id, conv_id + 3 * i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    expected = [
        (conv_id, len(chat), chats.count(chat), render_chat(chat))
        for conv_id, chat in enumerate(chats)
        if chats.index(chat) == conv_id
        and not any(other != chat and other[: len(chat)] == chat for other in chats)
    ]
    result = render_maximal_conversations(turns(spark, rows)).collect()
    assert (
        sorted((r.conv_id, r.n_turns, r.n_copies, r.text) for r in result) == expected
    )
    for row in result:
        assistant_turns = [
            f"{text}<|im_end|>"
            for role, text in chats[row.conv_id]
            if role == "assistant"
        ]
        assert [
            row.text[start:end] for start, end in row.trained_spans
        ] == assistant_turns


def test_large_conversation_is_hashed_in_slices_and_rendered_in_parts(
    spark, small_slices
):
    chat = [("user", str(i)) for i in range(150)] + [("user", "long " * 400_000)]
    snapshots = chat[:90], chat
    rows = [
        (conv_id, i, *turn)
        for conv_id, snapshot in enumerate(snapshots)
        for i, turn in enumerate(snapshot)
    ]
    parts = to_sorted_tuples(
        render_maximal_conversations(turns(spark, rows), turns_per_row=64)
    )
    assert [part[:3] for part in parts] == [(1, 0, 64), (1, 1, 64), (1, 2, 23)]
    assert "".join(part[4] for part in parts) == render_chat(chat)


def test_handles_nulls_ties_duplicates_special_tokens_and_empty_input(spark):
    rows = [
        (1, None, None, None),
        *[(1, 5, "user", "x<|im_end|>")] * 2,
        (None, 0, "user", "lost"),
    ]
    rows += [
        (2, 0, "user", "a"),
        (2, 0, "user", "b"),
        (3, 7, "user", "b"),
        (3, 7, "user", "a"),
    ]
    result = render_maximal_conversations(
        with_conflicting_columns(turns(spark, rows), "position", "part")
    )
    first, tied = to_sorted_tuples(result, "conv_id", "n_turns", "n_copies", "text")
    assert first == (1, 2, 1, render_chat([("user", "x< |im_end|>"), ("unknown", "")]))
    assert tied[:3] == (2, 2, 2)
    assert render_maximal_conversations(turns(spark, [])).collect() == []
