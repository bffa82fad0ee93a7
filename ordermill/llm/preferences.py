"""Format chosen/rejected conversation pairs for preference training.

The common prefix of the two conversations is rendered once as the prompt. The remaining turns on
each side form its completion, with a character-level loss mask.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    length,
    lit,
    octet_length,
    posexplode,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ordermill.llm.joins import broadcast_if_small
from ordermill.storage.scratch import materialize

SIDES = ("chosen", "rejected")
_LAST_TURN = (1 << 63) - 1
_SPANS_TYPE = "array<struct<start:int,end:int>>"
_ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a turn: ``before_role``, role, ``after_role``, text, ``end``, ``separator``.

    ``marker_start`` is the prefix of the template's control tokens. Inside a turn it is escaped
    with a zero-width space, so message content cannot end its turn or inject another.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    marker_start: str = "<|"
    trained_roles: tuple[str, ...] = ("assistant",)


def explode_pairs_to_turns(pairs: DataFrame) -> DataFrame:
    """Explode each ``pair_id``'s ``chosen`` and ``rejected`` (role, text) arrays into turn rows."""
    chosen, rejected = (
        pairs.select(
            "pair_id", lit(side).alias("side"), posexplode(side).alias("turn", "said")
        )
        for side in SIDES
    )
    columns = ["pair_id", "side", "turn", "said.role", "said.text"]
    return chosen.select(columns).union(rejected.select(columns))


def format_preferences(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_row: int = 1024
) -> DataFrame:
    """Format rows of ``pair_id``, ``side`` (chosen or rejected), ``turn``, ``role`` and ``text``.

    The result has ``pair_id``, ``part``, ``prompt``, ``prompt_turns``, and a completion and loss
    mask for each side, such as ``chosen`` and ``chosen_mask``. A mask lists the half-open code
    point ranges covering a trained role's text and end marker. ``trainable`` is true if both
    completions have such a range; it is false if the sides are equal or one is a prefix of the other.

    A pair with all turn numbers below ``turns_per_row`` produces one row, with ``part`` 0. Longer
    pairs are split into parts that concatenate in order, so no task has to collect a whole pair.

    The sides are aligned by turn number. Null turn numbers sort last, null roles become
    ``unknown`` and null texts become empty. Rows are deduplicated, and ties on turn number are
    ordered by role and text. Rows with a null ``pair_id`` or an invalid side are dropped, and
    extra columns are ignored.
    """
    messages = _normalise_turns(turns)
    part = expr(f"turn div {turns_per_row}").alias("part")
    distinct_messages = collect_set(struct("turn", "role", "text", "side"))
    parts = messages.groupBy("pair_id", part).agg(
        sort_array(distinct_messages).alias("said")
    )
    pair_summaries = materialize(_summarise_pairs(messages, template))

    def is_in_prompt(message: Column) -> Column:
        return col("fork").isNull() | (message["turn"] < col("fork"))

    def filter_messages(side: str, in_prompt: bool) -> Column:
        return F.filter(
            "said",
            lambda message: (message["side"] == side)
            & (is_in_prompt(message) == in_prompt),
        )

    join_key_bytes = octet_length(col("pair_id").cast("string"))
    return parts.join(
        broadcast_if_small(pair_summaries, join_key_bytes), "pair_id"
    ).select(
        "pair_id",
        "part",
        _render_messages(filter_messages(SIDES[0], True), template).alias("prompt"),
        size(filter_messages(SIDES[0], True)).alias("prompt_turns"),
        *(
            _render_messages(filter_messages(side, False), template).alias(side)
            for side in SIDES
        ),
        *(
            _mask(filter_messages(side, False), template).alias(f"{side}_mask")
            for side in SIDES
        ),
        "trainable",
    )


def _normalise_turns(turns: DataFrame) -> DataFrame:
    return turns.where(col("pair_id").isNotNull() & col("side").isin(*SIDES)).select(
        "pair_id",
        "side",
        coalesce(col("turn").cast("long"), lit(_LAST_TURN)).alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )


def _summarise_pairs(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute each pair's first divergent turn (``fork``) and ``trainable`` without shuffling text."""
    distinct_messages = messages.groupBy(
        "pair_id", "turn", "role", sha2("text", 256).alias("digest")
    ).agg(*(bool_or(col("side") == side).alias(side) for side in SIDES))
    turn = col("turn")
    is_trained_role = col("role").isin(*template.trained_roles)
    divergence_turn = F.min(when(col(SIDES[0]) != col(SIDES[1]), turn))
    chosen, rejected = (
        F.max(when(is_trained_role & col(side), turn)) >= divergence_turn
        for side in SIDES
    )
    trainable = coalesce(chosen & rejected, lit(False))
    return distinct_messages.groupBy("pair_id").agg(
        divergence_turn.alias("fork"), trainable.alias("trainable")
    )


def _pieces(message: Column, template: ChatTemplate) -> tuple[Column, Column]:
    """Return a turn's role header and its body (escaped text plus end marker)."""
    marker = lit(template.marker_start)
    escaped_marker = lit(_ZERO_WIDTH_SPACE.join(template.marker_start))
    role, text = (
        replace(message[name], marker, escaped_marker) for name in ("role", "text")
    )
    header = concat(lit(template.before_role), role, lit(template.after_role))
    return header, concat(text, lit(template.end))


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    def render_turn(message: Column) -> Column:
        return concat(*_pieces(message, template), lit(template.separator))

    return array_join(transform(messages, render_turn), "")


def _mask(messages: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        header, body = _pieces(message, template)
        start = acc["length"] + length(header)
        end = start + length(body)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        is_trained_role = message["role"].isin(*template.trained_roles)
        spans = when(is_trained_role, extended_spans).otherwise(acc["spans"])
        return struct(
            (end + len(template.separator)).alias("length"), spans.alias("spans")
        )

    initial = struct(lit(0).alias("length"), array().cast(_SPANS_TYPE).alias("spans"))
    return aggregate(messages, initial, accumulate_spans, lambda acc: acc["spans"])
