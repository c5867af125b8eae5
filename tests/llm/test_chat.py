"""Tests for chat layout normalization and template round trips, using synthetic chats."""

import json
import random

import pytest
from pyspark.sql import functions as F

from playledger.llm.chat_layouts import (
    MessageListSpec,
    TurnSpec,
    to_json_records,
    normalize_turns,
    summarize_schemas,
)
from playledger.llm.chat_template import ChatTemplate, format_conversations
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import make_df, get_physical_plan, with_conflicting_columns

RECORDS_SCHEMA = "conv_id long, position long, record string"
TURNS_SCHEMA = "conv_id long, position long, step int, role string, text string"
EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
LAYOUT_CASES = [
    (
        {"messages": [{"role": role, "content": text} for role, text in EXCHANGE]},
        EXCHANGE,
    ),
    (
        {
            "messages": [
                {
                    "role": "user",
                    "content": [{"text": "H"}, {"image": 1}, {"text": "i"}],
                },
                {"role": "assistant", "content": "Hello"},
            ]
        },
        EXCHANGE,
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                None,
                {"value": "Hello", "from": "gpt"},
                {"from": "tool"},
            ]
        },
        [*EXCHANGE, ("tool", "")],
    ),
    (
        {"instruction": "Hi", "input": "", "output": "Hello", "text": "ignored"},
        EXCHANGE,
    ),
    (
        {"instruction": "Add", "input": "1, 2", "output": 3},
        [("user", "Add\n\n1, 2"), ("assistant", "3")],
    ),
    (
        {"system": "Be brief", "prompt": "Hi", "completion": "Hello"},
        [("system", "Be brief"), *EXCHANGE],
    ),
    ({"prompt": "Hi", "response": "Hello", "meta": {"tags": [{"role": 1}]}}, EXCHANGE),
    ({"question": "Hi", "answer": "Hello"}, EXCHANGE),
    ({"role": None, "text": None}, [("", "")]),
    ({"role": "user", "content": '{"a": "b\\"}'}, [("user", '{"a": "b\\"}')]),
    (
        {"messages": [{"role": "user", "content": '[{"text": "x"}]'}]},
        [("user", '[{"text": "x"}]')],
    ),
    ({"role": "user", "text": '"\n' * 200_000}, [("user", '"\n' * 200_000)]),
    ({"title": "no chat"}, []),
]


def parse_formatted_conversations(formatted_df, template):
    """Map each conversation ID to its parsed turns and loss-masked text, in part order."""
    masked_col = template.masked_text(F.col("formatted"), "loss_spans").alias("masked")
    parts_df = formatted_df.select(
        "conv_id", "part", template.parse("formatted").alias("turns"), masked_col
    )
    conversations = {}
    for conv_id, _, turns, text in collect_sorted_rows(parts_df):
        prev_turns, loss_text = conversations.get(conv_id, ([], ""))
        conversations[conv_id] = (
            prev_turns + [(t["role"], t["text"]) for t in turns],
            loss_text + text,
        )
    return conversations


def test_normalizes_turns_for_each_layout(spark):
    rows = [
        (i, 0, json.dumps(record, indent=i % 2))
        for i, (record, _) in enumerate(LAYOUT_CASES)
    ]
    rows += [(90, 0, None), (91, 0, "{broken"), (92, 0, "[1]"), (93, 0, "")]
    turns_df = normalize_turns(
        with_conflicting_columns(make_df(spark, rows, RECORDS_SCHEMA))
    )
    assert collect_sorted_rows(turns_df, "conv_id", "step", "role", "text") == [
        (i, step, *turn)
        for i, (_, expected) in enumerate(LAYOUT_CASES)
        for step, turn in enumerate(expected)
    ]
    assert "Python" not in get_physical_plan(format_conversations(turns_df))


def test_schema_fingerprint_depends_only_on_json_paths(spark):
    records = [
        '{"messages": [{"role": "a", "content": "b"}]}',
        '{"messages":[{"content":null,"role":"{\\"c\\":1}"},{"role":"d"}]}',
        '{"messages": {"role": "a", "content": "b"}}',
    ]
    summary_df = summarize_schemas(
        make_df(spark, [(1, 0, record) for record in records], RECORDS_SCHEMA)
    )
    assert collect_sorted_rows(summary_df, "layout", "records", "paths") == [
        (
            "messages",
            2,
            [
                "$",
                "$.messages",
                "$.messages[]",
                "$.messages[].content",
                "$.messages[].role",
            ],
        ),
        (None, 1, ["$", "$.messages", "$.messages.content", "$.messages.role"]),
    ]


def test_normalizes_struct_columns_with_custom_layout(spark):
    schema = (
        "id long, chat struct<intro string, log array<struct<who string, says string>>>"
    )
    df = make_df(
        spark, [(1, {"intro": "Go", "log": [{"who": "bot", "says": "Hello"}]})], schema
    )
    layout = TurnSpec("system", "chat.intro"), MessageListSpec(
        "chat.log", "who", "says", {"bot": "assistant"}
    )
    turns_df = normalize_turns(
        to_json_records(df, F.col("id"), F.lit(0)), {"own": layout}
    )
    assert collect_sorted_rows(turns_df) == [
        (1, 0, 0, "system", "Go"),
        (1, 0, 1, "assistant", "Hello"),
    ]


def test_template_delimits_turns_and_emits_assistant_loss_spans(spark):
    turns_df = make_df(
        spark,
        [(1, 0, 0, "user", "a</turn>\\"), (1, 1, 0, "assistant", "🙂k")],
        TURNS_SCHEMA,
    )
    expected_text = (
        "<role>user</role>a<\\/turn>\\\\</turn>\n<role>assistant</role>🙂k</turn>\n"
    )
    span = {"start": expected_text.index("🙂"), "length": 2}
    assert collect_sorted_rows(format_conversations(turns_df)) == [
        (1, 0, expected_text, [span])
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[$", "{*\n", "#end")]
)
def test_text_containing_markers_round_trips(spark, template):
    rng = random.Random(1)
    fragments = [
        template.role_start,
        template.role_end,
        template.turn_end,
        *"\\\n<#$[é",
        "\\E",
        "turn>",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = {
        conv_id: [
            (rng.choice(["assistant", random_text()]), random_text())
            for _ in range(conv_id)
        ]
        for conv_id in range(1, 30)
    }
    rows = [
        (conv_id, i - 9, 0, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(
        make_df(spark, rows, TURNS_SCHEMA), template, part_positions=4
    )
    assert formatted_df.filter("conv_id = 29").count() == 8
    assert parse_formatted_conversations(formatted_df, template) == {
        conv_id: (turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in chats.items()
    }


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, 0, "user", "last"),
        (1, 2**63 - 1, 0, "assistant", "y" * 300_000),
        (1, 5, 0, "user", "b"),
        (1, 5, 0, "user", "a"),
        (1, 5, 0, "user", "a"),
        (1, -(2**63), 0, None, None),
        (None, 0, 0, "assistant", None),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA))
    )
    expected_turns = [
        ("", ""),
        *(("user", text) for text in "aab"),
        ("assistant", "y" * 300_000),
        ("user", "last"),
    ]
    assert parse_formatted_conversations(formatted_df, ChatTemplate()) == {
        1: (expected_turns, "y" * 300_000),
        None: ([("assistant", "")], ""),
    }


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(
        normalize_turns(make_df(spark, [], RECORDS_SCHEMA))
    ).isEmpty()


def test_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(role_start="### ")
