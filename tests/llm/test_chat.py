"""Tests for message reconstruction and chat formatting. All chat turns are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from larder.llm.chat import ChatTemplate, reconstruct_messages, format_conversations
from larder.llm.queries import compute_chat_digests
from larder.llm.queries_sql import CHAT_DIGESTS
from tests.helpers import assert_matches_sql, assert_same_rows, get_executed_plan
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

EVENT_SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"


def test_reconstructs_messages_regardless_of_row_order(spark):
    logs = {
        "Hello": [
            (1, "start", ""),
            (2, "delta", "Hel"),
            (2, "delta", "Hel"),
            (3, "delta", None),
            (4, "delta", "lo"),
        ],
        "haha": [(1, "delta", "ha"), (2, "delta", "ha")],
        "fixed": [
            (1, "start", "typo"),
            (5, "edit", "fixed"),
            (6, "typing", "?"),
            (7, None, "?"),
        ],
        "second try": [
            (1, "delta", "first"),
            (2, "regenerate", None),
            (2, "delta", "second"),
            (None, "delta", " try"),
        ],
        "back": [(1, "start", "x"), (2, "delete", None), (3, "edit", "back")],
        "b": [(1, "edit", "a"), (1, "edit", "b")],
        "": [(1, "start", None)],
        None: [(1, "start", "gone"), (2, "delete", None), (3, "delta", "late")],
    }
    events = [
        (1, turn, turn, seq, kind, "assistant" if seq == 1 else None, text)
        for turn, log in enumerate(logs.values())
        for seq, kind, text in log
    ]
    random.Random(1).shuffle(events)
    messages_df = reconstruct_messages(
        with_conflicting_columns(create_documents_df(spark, events, EVENT_SCHEMA))
    ).select("turn", "role", "text")
    assert_same_rows(
        messages_df,
        [
            (turn, "assistant", text)
            for turn, text in enumerate(logs)
            if text is not None
        ],
    )


def test_formats_ties_and_nulls_with_one_shuffle_and_no_python_udf(spark):
    events = [
        (None, 1, 7, 0, "start", "assistant", "😀 </s>"),
        (None, 0, 8, 0, "start", "user", "b"),
        (None, 0, 9, 0, "start", None, None),
    ]
    formatted_df = format_conversations(
        create_documents_df(spark, events, EVENT_SCHEMA)
    )
    assert get_executed_plan(formatted_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_executed_plan(formatted_df)
    (row,) = formatted_df.collect()
    assert row.formatted == (
        "<|turn|><|text|><|end|>\n<|turn|>user<|text|>b<|end|>\n<|turn|>assistant<|text|>😀 <␛/s><|end|>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["😀 <␛/s>"]
    assert (
        format_conversations(create_documents_df(spark, [], EVENT_SCHEMA)).collect()
        == []
    )


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[ROLE]", "[SAYS]", "[DONE]", escape="\\")],
)
def test_adversarial_and_long_texts_round_trip_through_split_conversation(
    spark, template
):
    rng = random.Random(2)
    tokens = [
        template.start,
        template.body,
        template.end,
        template.escape,
        *template.reserved,
        *"<|[\n\\$1😀 ",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(399)] + [
        generate_text("long", 200_000)
    ]
    turns = [(rng.choice(["assistant", "user", text[:20]]), text) for text in texts]
    events = [
        (1, turn, turn, 0, "start", *message) for turn, message in enumerate(turns)
    ]
    parts = format_conversations(
        create_documents_df(spark, events, EVENT_SCHEMA),
        template,
        True,
        part_bytes=5_000,
    ).selectExpr(
        "part",
        "formatted",
        f"{template.turns_of('formatted')} AS turns",
        f"{template.trained_texts('formatted', 'loss_spans')} AS trained",
    )
    parts = sorted(parts.collect())
    assert (
        len(parts) >= 7
        and [tuple(turn) for part in parts for turn in part.turns] == turns
    )
    assert [text for part in parts for text in part.trained] == [
        text for role, text in turns if role == "assistant"
    ]
    full_text = "".join(part.formatted for part in parts)
    assert (
        full_text.count(template.start) == full_text.count(template.end) == 400
        and "[INST]" not in full_text
    )


def make_edge_case_events():
    """Build events with sparse, tied and null turn numbers, and a null conversation ID."""
    turns_by_conv_id = {
        1: [1_023, 1_024],
        2: range(0, 5_000, 70),
        3: [0, *[None] * 90],
        4: [7] * 90,
        None: [-2_000, 1, 9_000] * 9,
    }
    return [
        (
            conv_id,
            turn,
            index,
            0,
            "start",
            ("user", "assistant", None)[index % 3],
            f"</s> {index % 40}" if index else None,
        )
        for conv_id, turns in turns_by_conv_id.items()
        for index, turn in enumerate(turns)
    ]


def test_splits_and_reassembles_large_conversations_regardless_of_turn_numbers(
    spark, nothing_is_light
):
    events_df = create_documents_df(spark, make_edge_case_events(), EVENT_SCHEMA)
    parts = format_conversations(events_df, keep_parts=True, part_bytes=700).collect()
    assert max(part.formatted.count("<|turn|>") for part in parts) <= 11
    assert_same_rows(
        format_conversations(events_df, part_bytes=700), format_conversations(events_df)
    )


def test_digests_match_reference_sql(spark, tmp_path):
    column_names = [column.split()[0] for column in EVENT_SCHEMA.split(", ")]
    pq.write_table(
        pa.table(list(zip(*make_edge_case_events())), column_names),
        tmp_path / "conversations.parquet",
    )
    digests_df = compute_chat_digests(
        create_documents_df(spark, make_edge_case_events(), EVENT_SCHEMA)
    )
    assert_matches_sql(digests_df.drop("formatted_chars"), CHAT_DIGESTS, str(tmp_path))


def test_rejects_templates_that_cannot_round_trip():
    with pytest.raises(ValueError):
        ChatTemplate(escape="|")
    with pytest.raises(ValueError):
        ChatTemplate(end="###")
