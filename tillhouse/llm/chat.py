"""Render logged conversations as training text using only built-in DataFrame functions.

A chat service logs the full history on every request, so most logged conversations are prefixes of a longer one.
Each prefix of each conversation gets a rolling hash, an anti-join drops conversations whose full hash matches a
proper prefix of another, and only the remaining conversations are rendered.

The rolling hash is a cumulative sum of per-turn hashes of position, role and text. Conversations that fit in one part
use a single window and shuffle their text once. Longer ones are numbered and summed in slices, giving the same hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    col,
    collect_set,
    concat,
    count,
    expr,
    lead,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import (
    with_running_totals,
    with_running_totals_by_slice,
)
from tillhouse.runtime import materialize

TURNS_PER_PART = 1024

_TURN_SORT_COLUMNS = ["turn", "role", "digest"]
_HASH_LANES = ["a", "b"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text and ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations in ``(conv_id, turn, role, text)`` rows, dropping any that are a prefix of another.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``trained_spans``: the ``(start, end)`` code point offsets
    of the trained role's messages, including their closing markers. Each conversation is one row (part 0) unless it
    exceeds ``turns_per_part`` turns, in which case it is split into parts to bound the size of each row and task.

    Only the relative order of turn numbers matters. Nulls sort first, and ties are broken by role and text hash.
    A null role becomes "unknown", null text becomes an empty string, and duplicate rows are removed. Identical
    conversations are deduplicated, keeping the smallest id. Rows with a null ``conv_id`` are dropped.
    Extra columns are ignored, and empty input produces empty output.
    """
    if turns_per_part < 1:
        raise ValueError("a part must hold at least one turn")
    cleaned_turns = turns.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )
    long_chat_ids = materialize(
        cleaned_turns.groupBy("conv_id")
        .count()
        .filter(col("count") > turns_per_part)
        .drop("count")
    )
    short_chats = lookup_join(cleaned_turns, long_chat_ids, "conv_id", "left_anti")
    long_chats = materialize(
        _split_into_parts(
            lookup_join(cleaned_turns, long_chat_ids, "conv_id", "left_semi"),
            turns_per_part,
        )
    )
    maximal_ids = materialize(
        _find_maximal_conversations(
            materialize(
                _hash_short_chat_prefixes(short_chats).union(
                    _hash_long_chat_prefixes(long_chats)
                )
            )
        )
    )

    turns_agg = collect_set(struct("turn", "role", "text")).alias("turns")
    short_parts = (
        short_chats.groupBy("conv_id")
        .agg(turns_agg)
        .join(maximal_ids, "conv_id", "left_semi")
    )
    long_parts = (
        lookup_join(long_chats, maximal_ids, "conv_id", "left_semi")
        .groupBy("conv_id", "part")
        .agg(turns_agg)
    )
    return _render_parts(
        long_parts.unionByName(short_parts.withColumn("part", lit(0))), template
    )


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Deduplicate turns and add ``digest``, ``place`` (0-based position), ``part`` and ``is_whole`` (last turn)."""
    distinct_turns = turns.distinct().withColumns(
        {"digest": _sha256_digest(col("text")), "step": lit(1)}
    )
    return with_running_totals(
        distinct_turns, _TURN_SORT_COLUMNS, ["step"], ["conv_id"]
    ).selectExpr(
        *turns.columns,
        "digest",
        "step_before AS place",
        f"step_before DIV {turns_per_part:d} AS part",
        "step_before + 1 = step_total AS is_whole",
    )


def _hash_short_chat_prefixes(turns: DataFrame) -> DataFrame:
    hashed_turns = (
        turns.withColumn("digest", _sha256_digest(col("text")))
        .drop("text")
        .repartition("conv_id")
        .distinct()
    )
    turn_window = Window.partitionBy("conv_id").orderBy(*_TURN_SORT_COLUMNS)
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    position = count("*").over(cumulative_window) - 1
    is_last_turn = lead("role").over(turn_window).isNull()
    indexed_turns = hashed_turns.withColumns(
        {"place": position, "is_whole": is_last_turn}
    )
    return _select_prefix_hashes(
        indexed_turns,
        [F.sum(_hash_turn(lane)).over(cumulative_window) for lane in _HASH_LANES],
    )


def _hash_long_chat_prefixes(indexed_turns: DataFrame) -> DataFrame:
    turn_hashes = indexed_turns.withColumns(
        {lane: _hash_turn(lane) for lane in _HASH_LANES}
    )
    running_totals = with_running_totals_by_slice(
        turn_hashes, "part", ["place"], _HASH_LANES, ["conv_id"]
    )
    return _select_prefix_hashes(
        running_totals, [col(f"{lane}_before") + col(lane) for lane in _HASH_LANES]
    )


def _select_prefix_hashes(turns: DataFrame, running_sums: list[Column]) -> DataFrame:
    """Select ``(conv_id, prefix, is_whole)`` per turn, where ``prefix`` is a 128-bit hash of the turns so far."""
    lane_hashes = (
        xxhash64(total.cast("decimal(38)")).alias(lane)
        for lane, total in zip(_HASH_LANES, running_sums)
    )
    return turns.select("conv_id", struct(*lane_hashes).alias("prefix"), "is_whole")


def _hash_turn(lane: str) -> Column:
    return xxhash64(lit(lane), "place", "role", "digest").cast("decimal(20)")


def _sha256_digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the smallest ``conv_id`` of each distinct conversation that is not a proper prefix of another."""
    full_hashes = (
        prefixes.filter("is_whole")
        .groupBy("prefix")
        .agg(F.min("conv_id").alias("conv_id"))
    )
    proper_prefixes = prefixes.filter("NOT is_whole").select("prefix").distinct()
    return full_hashes.join(proper_prefixes, "prefix", "left_anti").select("conv_id")


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def to_sortable_struct(turn: Column) -> Column:
        fields = {
            "turn": turn["turn"],
            "role": turn["role"],
            "digest": _sha256_digest(turn["text"]),
            "text": turn["text"],
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    rendered_turns = transform(
        "turns",
        lambda turn: concat(
            _render_turn_header(turn, template), _render_turn_body(turn, template)
        ),
    )
    return parts.withColumn(
        "turns", sort_array(transform("turns", to_sortable_struct))
    ).select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        array_join(rendered_turns, "").alias("text"),
        _compute_trained_spans(col("turns"), template).alias("trained_spans"),
    )


def _render_turn_header(turn: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.opening), turn["role"], lit(template.separator))


def _render_turn_body(turn: Column, template: ChatTemplate) -> Column:
    return concat(turn["text"], lit(template.closing))


def _compute_trained_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + length(_render_turn_header(turn, template))
        end = start + length(_render_turn_body(turn, template))
        appended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, appended_spans).otherwise(
            acc["spans"]
        )
        return struct(end.alias("end"), spans.alias("spans"))

    initial_value = expr(
        "struct(0L AS end, CAST(array() AS array<struct<start: long, end: long>>) AS spans)"
    )
    return aggregate(turns, initial_value, accumulate_spans)["spans"]
