"""Render conversations as training text with a loss mask, using only Spark expressions.

    <turn><role>user</role>Is 1 &lt; 2?<more/>Be brief.</turn>
    <turn><role>assistant</role>Yes.</turn>

Consecutive messages with the same role share a turn, separated by `<more/>`. In roles and texts,
`&`, `<` and `>` are XML-escaped, which prevents marker injection and lets all messages round-trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.llm.expressions import (
    bind,
    empty_if_null,
    prefix_scan,
    span,
    substrings,
)
from sitewarden.operators.groups import join_groups
from sitewarden.operators.ordering import add_row_numbers
from sitewarden.sources.workspace import materialize

SEGMENT_TURNS = 1024

_OPEN = "<turn><role>"
_ROLE_END = "</role>"
_MORE = "<more/>"
_CLOSE = "</turn>\n"
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
_MESSAGE_SORT_COLUMNS = ("is_unnumbered", "turn", "role", "text")


def format_conversations(
    messages: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format `(conv_id, turn, role, text)` rows as `(conv_id, segment, text, loss_mask)`.

    The mask lists the code point spans of the texts from `trained_roles`. A conversation produces
    one row per `segment_turns` messages, so a very long one is distributed across tasks. Segments
    are numbered from 0 and concatenate to the same text regardless of segment size: a turn that
    crosses a segment boundary is left open before it and is not reopened after it.

    Null roles and texts become empty strings. Messages are ordered by turn (nulls last), then
    role, then text, and duplicates are kept. Rows with a null `conv_id` form a single
    conversation. Other columns are ignored.
    """
    filled_cols = [empty_if_null(name).alias(name) for name in ("role", "text")]
    df = messages.select(
        "conv_id", F.isnull("turn").alias("is_unnumbered"), "turn", *filled_cols
    )
    long_ids = find_multi_segment_conversations(messages, segment_turns)
    if long_ids.isEmpty():
        segments = _as_single_segment(df)
    else:
        short_df, long_df = (
            join_groups(df, long_ids, ["conv_id"], how) for how in ("anti", "semi")
        )
        segments = _as_single_segment(short_df).unionByName(
            _split_into_segments(long_df, segment_turns)
        )
    turns = _merge_into_turns(F.col("messages"))
    fragments = bind(turns, lambda merged: _build_fragments(merged, trained_roles))
    rendered = F.inline(F.transform(F.array(fragments), _build_text_and_mask))
    return segments.select("conv_id", "segment", rendered)


def find_multi_segment_conversations(
    messages: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Return the `conv_id` of each conversation with more than `segment_turns` messages."""
    message_counts = messages.groupBy("conv_id").count()
    return materialize(
        message_counts.where(F.col("count") > segment_turns).select("conv_id")
    )


def parse_messages(formatted: Column) -> Column:
    """Parse formatted text back into the original `role` and `text` of each message.

    When a segment is parsed alone, the role is null for a turn opened in an earlier segment.
    """

    def parse_turn(parts: Column) -> Column:
        has_header = F.size(parts) > 1
        body = F.element_at(parts, -1)
        role = F.when(has_header, _unescape(F.get(parts, 0))).alias("role")
        content = F.when(has_header, body).otherwise(
            F.substr(body, F.lit(len(_MORE) + 1))
        )
        texts = F.split(F.replace(content, F.lit(_CLOSE)), _MORE)
        return F.transform(
            texts, lambda text: F.struct(role, _unescape(text).alias("text"))
        )

    turns = F.array_remove(F.split(formatted, _OPEN), "")
    return F.flatten(
        F.transform(turns, lambda turn: bind(F.split(turn, _ROLE_END), parse_turn))
    )


def extract_trained_text(formatted: Column, loss_mask: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without separators."""
    return _unescape(F.array_join(substrings(formatted, loss_mask), ""))


def _as_single_segment(df: DataFrame) -> DataFrame:
    """Collect each conversation into a single segment."""
    sorted_messages = F.sort_array(
        F.collect_list(F.struct(*_MESSAGE_SORT_COLUMNS))
    ).alias("messages")
    null_role = F.lit(None).cast("string")
    defaults = {
        "segment": F.lit(0).cast("long"),
        "role_before": null_role,
        "role_after": null_role,
    }
    return df.groupBy("conv_id").agg(sorted_messages).withColumns(defaults)


def _split_into_segments(df: DataFrame, segment_size: int) -> DataFrame:
    """Group ordered `messages` into segments, with the adjacent `role_before` and `role_after`."""
    # A unique row id breaks ties, so even a large run of duplicates can be split into slices.
    with_row_ids = materialize(df.withColumn("row_id", F.monotonically_increasing_id()))
    numbered = add_row_numbers(
        with_row_ids,
        "place",
        [*_MESSAGE_SORT_COLUMNS, "row_id"],
        within=["conv_id"],
        start=0,
    )
    prev_segment, own_segment, next_segment = (
        F.floor((F.col("place") + n) / segment_size) for n in (-1, 0, 1)
    )
    # Replicate each boundary message to the adjacent segment, which needs its role.
    exploded = numbered.withColumn(
        "segment", F.explode(F.sequence(prev_segment, next_segment))
    )
    segment, role = F.col("segment"), F.col("role")
    segments = exploded.groupBy("conv_id", "segment").agg(
        F.sort_array(
            F.collect_list(
                F.when(own_segment == segment, F.struct(*_MESSAGE_SORT_COLUMNS))
            )
        ).alias("messages"),
        F.max(F.when(own_segment < segment, role)).alias("role_before"),
        F.max(F.when(own_segment > segment, role)).alias("role_after"),
    )
    return segments.where(F.size("messages") > 0)


def _merge_into_turns(messages: Column) -> Column:
    """Merge consecutive messages with the same role into turns, each with a role and its texts."""

    def append_message(turns: Column, message: Column) -> Column:
        last_turn = F.try_element_at(turns, F.lit(-1))
        new_texts = F.array(message["text"])
        is_same_role = last_turn["role"] == message["role"]
        texts = F.when(is_same_role, F.concat(last_turn["texts"], new_texts)).otherwise(
            new_texts
        )
        prior_turns = F.when(
            is_same_role, F.slice(turns, 1, F.size(turns) - 1)
        ).otherwise(turns)
        turn = F.struct(message["role"].alias("role"), texts.alias("texts"))
        return F.concat(prior_turns, F.array(turn))

    empty_turns = F.array().cast("array<struct<role: string, texts: array<string>>>")
    return F.aggregate(messages, empty_turns, append_message)


def _build_fragments(turns: Column, trained_roles: Sequence[str]) -> Column:
    """Return a segment's markers and texts in order, each with an `is_trained` flag."""

    def make_fragment(text: Column, is_trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(is_trained).alias("is_trained"))

    def render_turn(turn: Column, turn_index: Column) -> Column:
        role = turn["role"]
        is_open = (turn_index == 0) & role.eqNullSafe(F.col("role_before"))
        stays_open = (turn_index == F.size(turns) - 1) & role.eqNullSafe(
            F.col("role_after")
        )

        def render_message(text: Column, index: Column) -> Column:
            header = F.concat(F.lit(_OPEN), _escape(role), F.lit(_ROLE_END))
            marker = make_fragment(
                F.when((index == 0) & ~is_open, header).otherwise(_MORE)
            )
            return F.array(
                marker, make_fragment(_escape(text), role.isin(list(trained_roles)))
            )

        end_tag = make_fragment(F.when(stays_open, "").otherwise(_CLOSE))
        return F.concat(
            F.flatten(F.transform(turn["texts"], render_message)), F.array(end_tag)
        )

    return F.flatten(F.transform(turns, render_turn))


def _build_text_and_mask(fragments: Column) -> Column:
    def to_loss_span(fragment: Column, end: Column) -> Column:
        return F.when(
            fragment["is_trained"], span(end - F.length(fragment["text"]), end)
        )

    end_offsets = prefix_scan(
        F.transform(fragments["text"], lambda text: F.length(text))
    )
    return F.struct(
        F.array_join(fragments["text"], "").alias("text"),
        F.filter(F.zip_with(fragments, end_offsets, to_loss_span), F.isnotnull).alias(
            "loss_mask"
        ),
    )


def _escape(text: Column) -> Column:
    for char, escaped in _ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    for char, escaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(char))
    return text
