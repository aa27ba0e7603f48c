"""Deduplicate chat log snapshots and render the remaining conversations as training text.

A service that logs the full history on every request stores many snapshots of a conversation, each
a prefix of the next. A rolling hash over the turns identifies every prefix, and an anti-join drops
conversations whose full hash matches a prefix of a longer one.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    length,
    lit,
    pmod,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from turnwise.llm.expressions import let, prefix_scan
from turnwise.llm.workspace import Workspace
from turnwise.operators.ordered import with_preceding_sum, with_position
from turnwise.storage.scratch import materialize

_ORDER = ("turn", "high", "low")
_LAST_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def header(self, role: Column) -> Column:
        """Render the opening marker and role line that precede a turn's text."""
        return concat(lit(self.opening), self._defused(role), lit("\n"))

    def body(self, text: Column) -> Column:
        """Render a turn's text, followed by the closing marker and a newline."""
        return concat(self._defused(text), lit(self.closing + "\n"))

    def _defused(self, text: Column) -> Column:
        """Escape template markers by inserting a space, so the text cannot inject another turn."""
        markers = "|".join(map(re.escape, (self.opening, self.closing)))
        return regexp_replace(text, f"(?s)(?={markers}).", "$0 ")


def render_maximal_conversations(
    conversations_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Render conversations that are not a prefix of another, keeping the lowest id of duplicates.

    ``conversations_df`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turn numbers are used only for ordering. The result has ``conv_id``, ``part``,
    ``n_turns``, ``n_copies`` (the number of identical logs), ``text`` and ``trained_spans``: the
    code point ranges of the trained role's messages, including the closing marker. Conversations
    are split into parts of at most ``turns_per_row`` turns to limit row size.

    Duplicate rows count once, and rows with a null ``conv_id`` are dropped. A null ``turn`` sorts
    last, a null ``role`` becomes "unknown" and a null ``text`` becomes empty. Ties on turn number
    are broken by content hash, so the order is consistent across conversations.
    """
    turns_df = _normalize_turns(conversations_df)
    with Workspace(conversations_df.sparkSession) as workspace:
        distinct_df = workspace.store(turns_df.select("conv_id", *_ORDER).distinct())
        indexed_df = workspace.store(
            with_position(distinct_df, ["conv_id"], _ORDER, "position")
        )
        maximal_df = materialize(
            indexed_df.join(
                workspace.store(_find_maximal_conversations(indexed_df)), "conv_id"
            )
        )

    turn = struct(
        "position",
        template.header(col("role")).alias("header"),
        template.body(col("text")).alias("body"),
        (col("role") == template.trained_role).alias("trained"),
    )
    return (
        turns_df.join(maximal_df, ["conv_id", *_ORDER])
        .groupBy(
            "conv_id", floor(col("position") / turns_per_row).alias("part"), "n_copies"
        )
        .agg(sort_array(collect_set(turn)).alias("turns"))
        .select(
            "conv_id",
            "part",
            size("turns").cast("long").alias("n_turns"),
            "n_copies",
            concat_ws("", transform("turns", _render_turn)).alias("text"),
            let(col("turns"), _loss_spans).alias("trained_spans"),
        )
    )


def _normalize_turns(conversations_df: DataFrame) -> DataFrame:
    role = coalesce(col("role").cast("string"), lit("unknown"))
    text = coalesce(col("text").cast("string"), lit(""))
    return conversations_df.filter(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long"),
        coalesce(col("turn").cast("long"), lit(_LAST_TURN)).alias("turn"),
        role.alias("role"),
        text.alias("text"),
        xxhash64(lit(1), role, text).alias("high"),
        xxhash64(lit(2), role, text).alias("low"),
    )


def _find_maximal_conversations(indexed_df: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` for the conversations left after prefix deduplication.

    A prefix hash is the sum of one 92-bit term per turn, derived from its content and position.
    """
    high = xxhash64("position", "high").cast("decimal(19,0)")
    term = (high * 2**28 + pmod(xxhash64("position", "low"), 2**28)).cast(
        "decimal(28,0)"
    )
    rolling_hash_df = with_preceding_sum(
        indexed_df, ["conv_id"], ["position"], term, "hash"
    )
    prefixes_df = rolling_hash_df.filter(col("position") > 0).select("hash").distinct()
    return (
        indexed_df.groupBy("conv_id")
        .agg(F.sum(term).alias("hash"))
        .groupBy("hash")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
        .join(prefixes_df, "hash", "anti")
        .drop("hash")
    )


def _render_turn(turn: Column) -> Column:
    return concat(turn.header, turn.body)


def _loss_spans(turns: Column) -> Column:
    def build_span(turn: Column, end: Column) -> Column:
        offsets = (end - length(turn.body)).alias("start"), (end - 1).alias("end")
        return when(turn.trained, struct(*offsets))

    ends = prefix_scan(
        transform(turns, lambda turn: length(_render_turn(turn))), lambda a, b: a + b
    )
    return array_compact(zip_with(turns, ends, build_span))
