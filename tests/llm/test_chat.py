"""Tests for chat formatting. All conversations are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sitewarden.llm import queries
from sitewarden.llm.chat import (
    format_conversations,
    parse_messages,
    extract_trained_text,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, stored
from tests.support import get_executed_plan, collect_sorted_rows


def messages(spark, rows):
    types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    columns = enumerate(types.items())
    return make_df(
        spark, **{name: pa.array([r[i] for r in rows], t) for i, (name, t) in columns}
    )


def assert_round_trip(formatted_df, rows):
    text, mask = F.col("text"), F.col("loss_mask")
    parsed_df = formatted_df.select(
        "conv_id", parse_messages(text), extract_trained_text(text, mask)
    )
    expected = {}
    for conv_id, _, role, content in rows:
        expected.setdefault(conv_id, []).append((role or "", content or ""))
    assert {
        conv_id: (turns, trained_text)
        for conv_id, turns, trained_text in parsed_df.collect()
    } == {
        conv_id: (
            turns,
            "".join(content for role, content in turns if role == "assistant"),
        )
        for conv_id, turns in expected.items()
    }


def test_merges_adjacent_messages_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "Sí 🧯"),
        (1, 1, "user", "Short."),
        (1, 0, "user", "1 < 2?"),
    ]
    [(_, _, text, mask)] = format_conversations(messages(spark, rows)).collect()
    assert text == (
        "<turn><role>user</role>1 &lt; 2?<more/>Short.</turn>\n"
        "<turn><role>assistant</role>Sí 🧯</turn>\n"
    )
    assert [text[start:end] for start, end in mask] == ["Sí 🧯"]


def test_markers_in_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    parts = [
        "<turn><role>",
        "</role>",
        "<more/>",
        "</turn>\n",
        "&",
        "lt;",
        "&amp;",
        "\\",
        "\ufeff",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(5))) for _ in range(2000)
    ] + EDGE_CASE_TEXTS
    roles = ["user", "assistant", "assistant", None, "</role>assistant"]
    rows = [
        (i % 300 or None, i // 300, rng.choice(roles), t) for i, t in enumerate(texts)
    ]
    assert_round_trip(format_conversations(messages(spark, rows)), rows)


def test_preserves_ties_and_duplicates_in_deterministic_order(spark):
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (1, 0, "system", "c"),
    ]
    assert_round_trip(format_conversations(messages(spark, rows)), sorted(rows))
    assert format_conversations(messages(spark, [])).isEmpty()


def test_splits_long_conversation_into_segments(spark):
    rows = [(1, turn, "user", "x") for turn in [*range(2500), None]]
    message_count = F.size(parse_messages(F.col("text")))
    segments = collect_sorted_rows(
        format_conversations(messages(spark, rows)), "segment", message_count
    )
    assert segments == [(0, 1024), (1, 1024), (2, 453)]


@pytest.mark.parametrize("turn", [None, 7])
def test_splits_conversation_with_null_or_duplicate_turn_numbers(spark, turn):
    formatted_df = format_conversations(
        messages(spark, [(1, turn, "user", "x")] * 2500)
    )
    message_count = F.size(parse_messages(F.col("text")))
    assert collect_sorted_rows(formatted_df, "segment", message_count) == [
        (0, 1024),
        (1, 1024),
        (2, 452),
    ]


def test_merges_adjacent_messages_regardless_of_turn_numbers(spark):
    rows = [(1, turn, "user", "x") for turn in (1023, 1024, 10**9, None)]
    assert collect_sorted_rows(format_conversations(messages(spark, rows)), "text") == [
        ("<turn><role>user</role>x<more/>x<more/>x<more/>x</turn>\n",)
    ]


@pytest.mark.parametrize("size", [1, 4])
def test_text_and_mask_are_independent_of_segment_size(spark, many_partitions, size):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", None]
    turn_keys = [
        (conv_id, turn)
        for conv_id in (None, 1)
        for turn in [*range(40), 3, 3, None, None]
    ]
    rows = [
        (*key, rng.choice(roles), rng.choice(["", "<more/>", "🧯"]))
        for key in turn_keys
    ]
    df = messages(spark, [*rows, (2, 0, "user", "alone")])

    def format_and_reassemble(segment_turns):
        formatted_df = format_conversations(df, segment_turns=segment_turns)
        conversations = {}
        for conv_id, _, text, mask in formatted_df.orderBy("segment").collect():
            prefix, spans = conversations.get(conv_id, ("", []))
            shifted_spans = [
                (len(prefix) + start, len(prefix) + end) for start, end in mask
            ]
            conversations[conv_id] = prefix + text, spans + shifted_spans
        return conversations

    assert format_and_reassemble(size) == format_and_reassemble(1000)


def test_sample_conversations_round_trip_with_one_shuffle_and_no_python_udfs(
    spark, sample
):
    formatted_df = queries.format_conversations(spark, sample)
    rows = stored(sample, "conversations", "conv_id", "turn", "role", "text")
    assert_round_trip(formatted_df, sorted(rows))
    assert re.findall("Python|Arrow|Exchange", get_executed_plan(formatted_df)) == [
        "Exchange"
    ]
