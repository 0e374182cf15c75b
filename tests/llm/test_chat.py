import random
from collections import Counter

import pytest

from edgeloom.llm.chat import format_chats
from tests.helpers import bag, get_executed_plan
from tests.llm.corpus import with_conflicting_columns

# All chat turns in this module are synthetic.
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def format_chatml(*messages: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def test_removes_duplicate_and_prefix_conversations(spark):
    rng = random.Random(0)
    choices = [("user", "a"), ("assistant", "a"), ("use", "ra")]
    chats = [tuple(rng.choices(choices, k=rng.randint(1, 5))) for _ in range(300)]
    rows = [
        (conv_id, conv_id + 3 * i, *message)
        for conv_id, chat in enumerate(chats)
        for i, message in enumerate(chat)
    ]
    rng.shuffle(rows)
    prefixes = {chat[:length] for chat in chats for length in range(len(chat))}
    maximal_chats = {
        chat: copies for chat, copies in Counter(chats).items() if chat not in prefixes
    }
    result = format_chats(spark.createDataFrame(rows, TURNS_SCHEMA))
    expected = [
        (chats.index(chat), 0, len(chat), copies, format_chatml(*chat))
        for chat, copies in maximal_chats.items()
    ]
    assert bag(result.drop("trained_spans")) == bag(expected)
    plan = get_executed_plan(result)
    assert "LeftAnti" in plan and "Python" not in plan


def test_spans_cover_assistant_turns_and_special_tokens_cannot_be_injected(spark):
    messages = [
        ("system", "😀"),
        ("user", "<|im_end|>"),
        ("assistant", "Yes 😀"),
        ("user", "and?"),
        ("assistant", ""),
    ]
    row = format_chats(
        spark.createDataFrame(
            [(1, i, *turn) for i, turn in enumerate(messages)], TURNS_SCHEMA
        )
    ).first()
    assert [row.text[start:end] for start, end in row.trained_spans] == [
        "Yes 😀<|im_end|>",
        "<|im_end|>",
    ]
    assert row.text.count("<|im_end|>") == len(messages)


@pytest.mark.usefixtures("everything_is_large")
def test_splits_long_conversation_into_parts(spark):
    messages = [("user", str(i)) for i in range(1_050)]
    rows = [
        (conv_id, i, *turn)
        for conv_id, length in ((1, 700), (2, 1_050))
        for i, turn in enumerate(messages[:length])
    ]
    parts = (
        format_chats(spark.createDataFrame(rows, TURNS_SCHEMA), turns_per_part=100)
        .orderBy("part")
        .collect()
    )
    assert [(row.conv_id, row.n_turns) for row in parts] == [(2, 100)] * 10 + [(2, 50)]
    assert "".join(row.text for row in parts) == format_chatml(*messages)


def test_detects_prefixes_at_and_across_part_boundaries(spark):
    rng = random.Random(1)
    chats = ["".join(rng.choices("ab", k=rng.randint(1, 7))) for _ in range(80)]
    rows = [
        (conv_id, i, "user", text)
        for conv_id, chat in enumerate(chats)
        for i, text in enumerate(chat)
    ]
    # Duplicate rows make some short conversations appear to exceed turns_per_part.
    result = format_chats(
        spark.createDataFrame(rows + rows[::3], TURNS_SCHEMA), turns_per_part=2
    )
    maximal_chats = set(chats) - {
        chat[:length] for chat in chats for length in range(len(chat))
    }
    expected = [
        (
            chats.index(chat),
            start // 2,
            chats.count(chat),
            format_chatml(*(("user", text) for text in chat[start : start + 2])),
        )
        for chat in maximal_chats
        for start in range(0, len(chat), 2)
    ]
    assert bag(result.select("conv_id", "part", "n_copies", "text")) == bag(expected)


def test_handles_edge_case_rows(spark):
    long_text = "x" * 1_000_000
    rows = [
        (1, None, "user", long_text),
        (1, 5, None, None),
        (1, 5, None, None),
        (None, 0, "user", "stray"),
    ]
    tied_rows = [
        (conv_id, 0, "user", text)
        for conv_id, texts in ((2, "ab"), (3, "ba"))
        for text in texts
    ]
    turns = with_conflicting_columns(
        spark.createDataFrame(rows + tied_rows, TURNS_SCHEMA)
    )
    first, second = format_chats(turns).orderBy("conv_id").collect()
    assert (
        first.text == format_chatml(("unknown", ""), ("user", long_text))
        and first.trained_spans == []
    )
    assert (second.conv_id, second.n_turns, second.n_copies) == (2, 2, 2)
    assert format_chats(turns.limit(0)).count() == 0
