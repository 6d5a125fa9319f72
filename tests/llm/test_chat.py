"""Tests for chat formatting, which drops duplicate and prefix conversations. All turns are synthetic."""

import random

from tests.comparing import assert_matches_sql
from tests.llm.samples import get_executed_plan, table, with_conflicting_columns
from tillhouse.llm.chat import ChatTemplate, format_chats
from tillhouse.llm.plain_sql import MAXIMAL_CHATS_SQL
from tillhouse.llm.queries import chat_texts

SIMPLE_TEMPLATE = ChatTemplate("[", "]", ";")


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "conv_id long, turn long, role string, text string")
    )


def test_prefix_deduplication_matches_pairwise_comparison(spark):
    rng = random.Random(5)
    turn_choices = [("user", "a"), ("user", "b"), ("assistant", "a"), ("use", "ra")]
    chats = {
        conv_id: rng.choices(turn_choices, k=rng.randint(1, 6))
        for conv_id in range(300)
    }
    # Turn numbering varies by conversation, and some prefixes fit in one part while their continuations do not.
    rows = [
        (conv_id, conv_id % 3 + i * (1 + conv_id % 2), *turn)
        for conv_id, chat in chats.items()
        for i, turn in enumerate(chat)
    ]
    rendered: dict[int, str] = {}
    for row in sorted(
        format_chats(
            make_turns_df(spark, rows), SIMPLE_TEMPLATE, turns_per_part=4
        ).collect()
    ):
        rendered[row.conv_id] = rendered.get(row.conv_id, "") + row.text
        assert row.n_turns <= 4
    assert rendered == {
        conv_id: "".join(f"[{role}]{text};" for role, text in chat)
        for conv_id, chat in chats.items()
        if not any(
            other[: len(chat)] == chat and (other != chat or other_id < conv_id)
            for other_id, other in chats.items()
        )
    }


def test_renders_edge_case_turns_with_spans_covering_assistant_responses(spark):
    long_text = "😀" * 200_000
    rows = [
        (1, 1, "assistant", "é"),
        (1, 1, "assistant", "é"),
        (1, None, None, long_text),
        (1, 1, "user", "tie"),
    ]
    rows += [(1, 7, "assistant", None), (None, 0, "user", "stray")]
    (chat,) = format_chats(make_turns_df(spark, rows), SIMPLE_TEMPLATE).collect()
    assert chat[:4] == (
        1,
        0,
        4,
        f"[unknown]{long_text};[assistant]é;[user]tie;[assistant];",
    )
    assert [chat.text[start:end] for start, end in chat.trained_spans] == ["é;", ";"]
    assert format_chats(make_turns_df(spark, [])).isEmpty()


def test_splits_into_bounded_parts_by_turn_position_not_turn_number(spark):
    unnumbered_turns = [(1, None, "user", f"line {i}") for i in range(25)]
    timestamped_turns = [
        (2, 1_700_000_000 + 60_000 * i, "user", "tick") for i in range(3)
    ]
    duplicate_turns = [(3, i, "user", "again") for i in range(2)] * 20
    prefix_turns = [(4, 5, "user", "again"), *[(5, 0, "user", "tick")] * 30]
    parts = format_chats(
        make_turns_df(
            spark, unnumbered_turns + timestamped_turns + duplicate_turns + prefix_turns
        ),
        SIMPLE_TEMPLATE,
        turns_per_part=10,
    ).collect()
    assert sorted(row[:3] for row in parts) == [
        (1, 0, 10),
        (1, 1, 10),
        (1, 2, 5),
        (2, 0, 3),
        (3, 0, 2),
    ]
    rendered_turns = "".join(row.text for row in parts if row.conv_id == 1).split(";")[
        :-1
    ]
    assert sorted(rendered_turns) == sorted(
        f"[user]{text}" for *_, text in unnumbered_turns
    )


def test_query_matches_sql_without_python_udfs(spark, medium_data):
    result_df = chat_texts(spark, medium_data)
    assert "Python" not in get_executed_plan(result_df)
    assert_matches_sql(result_df.drop("trained_spans"), medium_data, MAXIMAL_CHATS_SQL)
