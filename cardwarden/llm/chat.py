"""Conversations as training texts of a limited number of tokens, with loss masks, in built-in functions only.

Prefix sums of the turns' tokens cut a conversation into windows at turn boundaries. Each later window begins with
the system turn and the last few turns before it. Those repeats are context only: every assistant text lies under
the loss mask exactly once. A long conversation is spread over many tasks, so one may have any length.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.llm.corpus import sanitized_text
from cardwarden.operators.ordering import running_across_tasks
from cardwarden.operators.relational import null_safe_join, union_all
from cardwarden.runtime import materialize

SYSTEM, ASSISTANT = "system", "assistant"

_TURN_ORDER = ("turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Inside roles and texts, ``&`` becomes ``&amp;``, and the first character of these markers and of the other
    ``reserved`` strings becomes its code in the form ``&#60;``.
    """

    turn_start: str = "<s>"
    role_end: str = "<|sep|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
        "<|im_start|>",
        "<|im_end|>",
    )

    def __post_init__(self):
        # Strings of this form cannot overlap, and neither escaping nor joining can bring one about.
        if not all(
            re.fullmatch(r"[<\[][^<>\[\]&]+[>\]]", control) for control in self.controls
        ):
            raise ValueError(
                "control strings must be names in angle or square brackets"
            )
        if len(set(self.controls)) < len(self.controls):
            raise ValueError("control strings must differ")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    @property
    def _escapes(self) -> list[tuple[Column, Column]]:
        pairs = [
            ("&", "&amp;"),
            *(
                (control, f"&#{ord(control[0])};{control[1:]}")
                for control in self.controls
            ),
        ]
        return [(F.lit(plain), F.lit(escaped)) for plain, escaped in pairs]

    def escape(self, text: Column) -> Column:
        return reduce(lambda done, pair: F.replace(done, *pair), self._escapes, text)

    def unescape(self, text: Column) -> Column:
        return reduce(
            lambda done, pair: F.replace(done, *reversed(pair)),
            reversed(self._escapes),
            text,
        )

    def parse(self, formatted: Column) -> Column:
        """The ``role`` and ``text`` of each turn of a formatted text, as they were given."""

        def turn(written: Column) -> Column:
            role, text = (
                self.unescape(F.substring_index(written, self.role_end, side))
                for side in (1, -1)
            )
            return F.struct(role.alias("role"), text.alias("text"))

        written = F.split(
            F.replace(formatted, F.lit(self.turn_end)), re.escape(self.turn_start)
        )
        return F.transform(F.slice(written, 2, F.size(written)), turn)


def estimated_tokens(text: Column) -> Column:
    """A cautious stand-in for a tokenizer: one token per three bytes."""
    return F.ceil(F.octet_length(text) / 3)


def format_conversations(
    turns: DataFrame,
    budget: int = 1024,
    history_tokens: int = 384,
    history_turns: int = 2,
    template: ChatTemplate = ChatTemplate(),
    count_tokens: Callable[[Column], Column] = estimated_tokens,
    turns_per_task: int = 10_000,
) -> DataFrame:
    """One row per window: ``conv_id``, ``first_turn``, ``n_context``, ``text``, ``loss_spans``, ``n_tokens``.

    ``first_turn`` counts the turns of the conversation's earlier windows. The first ``n_context`` turns of ``text``
    are repeats: the opening turn if its role is ``system``, and at most ``history_turns`` turns of at most
    ``history_tokens`` from the previous window. ``loss_spans`` are code-point ranges, from 0 and without their end.
    Turns are never cut, so a window exceeds ``budget`` only if the system turn leaves no room for its one new turn;
    ``over_budget`` marks these.

    A null role or text is empty, and a null ``conv_id`` is one conversation. Turns are ordered by ``turn`` (null
    first), role and text; repeated rows are repeated turns. Other columns are ignored, and no rows give no windows.

    Conversations of up to ``turns_per_task`` turns take one shuffle. Longer ones are split, with the same result.
    """
    given = _count_turn_tokens(turns, template, count_tokens)
    long = (
        turns.groupBy("conv_id")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > turns_per_task)
    )
    if long.isEmpty():
        placed = [_with_prefix_sums(given)]
    else:
        long = materialize(long, "long_conversations")
        short_ones, long_ones = (
            null_safe_join(given, long, ["conv_id"], how)
            for how in ("left_anti", "left_semi")
        )
        placed = [
            _with_prefix_sums(short_ones),
            _with_distributed_prefix_sums(long_ones),
        ]
    spans = (_group_turns_into_spans(part, budget, history_tokens) for part in placed)
    windows = union_all(
        _with_history(part, budget, history_tokens, history_turns) for part in spans
    )
    return _render_windows(windows, template, budget)


def extract_loss_texts(template: ChatTemplate = ChatTemplate()) -> Column:
    """Of a window: the texts under its loss mask, unescaped."""
    masked = F.transform(
        "loss_spans",
        lambda span: F.substring(
            "text", span["start"] + 1, span["end"] - span["start"]
        ),
    )
    return F.transform(masked, template.unescape)


def extract_new_turns(template: ChatTemplate = ChatTemplate()) -> Column:
    """Of a window: the turns that no earlier window has, read back from its text."""
    return F.filter(
        template.parse(F.col("text")), lambda _, place: place >= F.col("n_context")
    )


def compute_conversation_digests(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Per conversation, counts and SHA-256 digests of its turns and loss texts, for auditing formatted output.

    A digest cannot be put together from parts, so here each conversation must fit into one row.
    """

    def joined(texts: Column) -> Column:
        return F.array_join(texts, "")

    read_back = windows.withColumn("turns", extract_new_turns(template)).select(
        "conv_id",
        "first_turn",
        F.size("turns").alias("n_turns"),
        F.length("text").alias("n_chars"),
        joined(
            F.transform(
                "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
            )
        ).alias("turns"),
        joined(extract_loss_texts(template)).alias("loss"),
    )
    gathered = read_back.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sum("n_chars").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("first_turn", "turns", "loss"))).alias(
            "windows"
        ),
    )
    return gathered.select(
        "conv_id",
        "n_turns",
        F.sha2(joined(F.col("windows.turns")), 256).alias("turns_sha256"),
        F.length(joined(F.col("windows.loss"))).cast("long").alias("loss_chars"),
        F.sha2(joined(F.col("windows.loss")), 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("windows").alias("n_windows"),
    )


def _count_turn_tokens(
    turns: DataFrame, template: ChatTemplate, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Each of a turn's three markers is one token."""
    given = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63))).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        sanitized_text().alias("text"),
    )
    tokens = sum(
        (count_tokens(template.escape(F.col(part))) for part in ("role", "text")),
        F.lit(3),
    )
    return given.withColumn("tokens", tokens.cast("long"))


def _with_prefix_sums(turns: DataFrame) -> DataFrame:
    """Add each turn's ``place`` and token ``end`` in its conversation, and that one's ``n_turns`` and ``system``."""
    in_order = Window.partitionBy("conv_id").orderBy(*_TURN_ORDER)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return turns.withColumns(
        {
            "place": F.count("*").over(so_far) - 1,
            "end": F.sum("tokens").over(so_far),
            "n_turns": F.count("*").over(
                in_order.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            "system": F.first(
                F.when(F.col("role") == SYSTEM, F.struct("role", "text", "tokens"))
            ).over(so_far),
        }
    )


def _with_distributed_prefix_sums(turns: DataFrame) -> DataFrame:
    """``_with_prefix_sums`` for conversations that are too long for one task."""
    first = F.min(
        F.struct(
            "turn",
            "role",
            F.when(F.col("role") == SYSTEM, F.col("text")).alias("text"),
            "tokens",
        )
    )
    system = F.when(first["role"] == SYSTEM, first.dropFields("turn"))
    wholes = turns.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), system.alias("system")
    )
    summed = running_across_tasks(
        turns, ["conv_id"], _TURN_ORDER, {"place": F.lit(1), "end": F.col("tokens")}
    )
    return null_safe_join(
        summed.withColumn("place", F.col("place") - 1), wholes, ["conv_id"], "inner"
    )


def _system_token_count() -> Column:
    return F.coalesce(F.col("system.tokens"), F.lit(0))


def _sum_tokens(turns: Column) -> Column:
    return F.aggregate(
        turns, F.lit(0).cast("long"), lambda total, turn: total + turn["tokens"]
    )


def _group_turns_into_spans(
    placed: DataFrame, budget: int, history_tokens: int
) -> DataFrame:
    """Gather the new turns of each window.

    A frame as wide as the room beside the system turn slides over the tokens, in strides that leave space for
    history. A turn belongs to the first frame that reaches its end, or stands alone if it begins before that frame.
    """
    room = F.greatest(budget - _system_token_count(), F.lit(1))
    stride = room - F.least(F.lit(history_tokens), F.floor(room / 2))
    end = F.col("end") - _system_token_count()
    frame = F.greatest(F.ceil((end - room) / stride), F.lit(0))
    inside = (frame == 0) | (end - F.col("tokens") >= frame * stride)
    turns = F.sort_array(
        F.collect_list(
            F.struct("place", F.struct("role", "text", "tokens").alias("turn"))
        )
    )
    return placed.groupBy("conv_id", frame.alias("frame"), inside.alias("inside")).agg(
        F.min("place").alias("first_turn"),
        turns["turn"].alias("turns"),
        F.first("n_turns").alias("n_turns"),
        F.first("system").alias("system"),
    )


def _with_history(
    spans: DataFrame, budget: int, history_tokens: int, history_turns: int
) -> DataFrame:
    """Let each span hand its last turns to the next one, which takes as many of them as it has room for."""
    following = F.col("first_turn") + F.size("turns")
    system_turns = (F.col("system").isNotNull() & (F.col("first_turn") == 0)).cast(
        "int"
    )
    tail = F.filter(
        "turns",
        lambda _, place: place
        >= F.greatest(F.size("turns") - history_turns, system_turns),
    )
    own = F.struct("first_turn", "turns", F.lit(None).alias("offered"), "system")
    handed_on = F.struct(
        following.alias("first_turn"),
        F.lit(None).alias("turns"),
        tail.alias("offered"),
        F.lit(None).alias("system"),
    )
    both = F.array_compact(
        F.array(own, F.when(following < F.col("n_turns"), handed_on))
    )
    met = (
        spans.select("conv_id", F.inline(both))
        .groupBy("conv_id", "first_turn")
        .agg(
            *(
                F.first(name, ignorenulls=True).alias(name)
                for name in ("turns", "offered", "system")
            )
        )
    )
    room = F.least(
        F.lit(history_tokens),
        budget - _system_token_count() - _sum_tokens(F.col("turns")),
    )
    history = F.filter(
        "offered",
        lambda _, place: _sum_tokens(F.slice("offered", place + 1, history_turns))
        <= room,
    )
    context = F.concat(F.array_compact(F.array("system")), history)
    return met.select(
        "conv_id",
        "first_turn",
        F.coalesce(context, F.array()).alias("context"),
        "turns",
    )


def _render_windows(
    windows: DataFrame, template: ChatTemplate, budget: int
) -> DataFrame:
    def escaped(turn: Column) -> Column:
        head = F.concat(
            F.lit(template.turn_start),
            template.escape(turn["role"]),
            F.lit(template.role_end),
        )
        return F.struct(
            head.alias("head"),
            template.escape(turn["text"]).alias("body"),
            turn["role"].alias("role"),
        )

    def advance(ends: Column, turn: Column) -> Column:
        size = F.length(turn["head"]) + F.length(turn["body"]) + len(template.turn_end)
        return F.array_append(ends, F.element_at(ends, -1) + size)

    def loss_span(turn: Column, place: Column) -> Column:
        end = F.col("bounds")[place + 1] - len(template.turn_end)
        span = F.struct((end - F.length(turn["body"])).alias("start"), end.alias("end"))
        return F.when((turn["role"] == ASSISTANT) & (place >= F.col("n_context")), span)

    laid_out = windows.select(
        "conv_id",
        "first_turn",
        F.size("context").alias("n_context"),
        F.transform(F.concat("context", "turns"), escaped).alias("turns"),
        _sum_tokens(F.concat("context", "turns")).alias("n_tokens"),
    ).withColumn(
        "bounds", F.aggregate("turns", F.array(F.lit(0)).cast("array<int>"), advance)
    )
    written = F.transform(
        "turns",
        lambda turn: F.concat(turn["head"], turn["body"], F.lit(template.turn_end)),
    )
    return laid_out.select(
        "conv_id",
        "first_turn",
        "n_context",
        F.array_join(written, "").alias("text"),
        F.array_compact(F.transform("turns", loss_span)).alias("loss_spans"),
        "n_tokens",
        (F.col("n_tokens") > budget).alias("over_budget"),
    )
