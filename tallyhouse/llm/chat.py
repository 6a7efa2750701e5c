"""Convert reply trees into conversations for fine-tuning, using only DataFrame functions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.ranking import max_row_per_key, top_n_per_group
from tallyhouse.sources.scratch import Workspace, materialize

# Strings that common chat models interpret as control tokens.
COMMON_CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|endoftext|>",
)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start role role_end text turn_end``.

    Markers and ``reserved`` strings inside a role or text are escaped with a backslash after their
    first character; those that already have backslashes there get one more. This prevents turn
    injection, leaves all other text unchanged, and is fully reversible.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = COMMON_CONTROL_TOKENS
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for control in self._controls:
            suffixes = (control[start:] for start in range(1, len(control)))
            overlaps = any(
                suffix.startswith(other) or other.startswith(suffix)
                for suffix in suffixes
                for other in self._controls
            )
            if overlaps or len(control) < 2 or "\\" in control:
                raise ValueError(
                    f"{control!r} cannot be escaped reversibly in this template"
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    @property
    def _first_characters(self) -> str:
        alternatives = (
            rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in self._controls
        )
        # A character class lookahead is far cheaper than trying every alternative at each position.
        first_chars = "".join(re.escape(control[0]) for control in self._controls)
        return f"(?=[{first_chars}])({'|'.join(alternatives)})"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._first_characters, r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._first_characters + r"\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``(role, text)`` turns."""
        start, separator, end = map(
            re.escape, (self.turn_start, self.role_end, self.turn_end)
        )
        pattern = F.lit(f"(?s){start}(.*?){separator}(.*?){end}")
        return F.zip_with(
            F.regexp_extract_all(formatted, pattern, 1),
            F.regexp_extract_all(formatted, pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def masked_texts(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text of each loss mask span, in order."""
        return F.transform(
            spans,
            lambda span: self.unescape(
                formatted.substr(span["start"] + 1, span["end"] - span["start"])
            ),
        )


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to messages that each reply to the previous one.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by
    role and text.
    """
    window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    row_number = F.row_number().over(window)
    columns = {
        "message_id": row_number,
        "parent_id": row_number - 1,
        "score": F.lit(0.0),
    }
    return (
        turns.select("conv_id", "turn", "role", "text")
        .withColumns(columns)
        .drop("turn")
    )


def select_best_branches(messages: DataFrame, max_branches: int = 1) -> DataFrame:
    """Select the best root-to-leaf paths of each conversation, with one row per path and turn.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. Paths are ranked by descending mean score, then descending length,
    then leaf ``message_id``. Returns ``conv_id``, ``branch`` (the rank, from 1 to
    ``max_branches``), ``branch_score``, ``turn`` (from 0), ``message_id``, ``role`` and ``text``.

    A message whose parent is null or unknown is a root. Null scores default to 0. Messages are
    deduplicated by id, keeping the greatest by score, role, text and parent. Messages without a
    ``conv_id`` or ``message_id``, or that cannot reach a root because of a cycle, are dropped.

    Each self-join doubles the distance to the ancestor (pointer jumping), so a depth of ``d``
    takes ``log d`` joins of narrow rows. No row ever holds a full path or a list of replies.
    """
    keys = ["conv_id", "message_id"]
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")
    messages = messages.select(*keys, "parent_id", "role", "text", score).dropna(
        subset=keys
    )
    with Workspace(messages.sparkSession) as scratch:
        messages = scratch.keep(
            max_row_per_key(messages, keys, ["score", "role", "text", "parent_id"])
        )
        ancestor_tables, rooted = _build_ancestor_tables(messages, scratch)
        parents = messages.selectExpr("conv_id", "parent_id AS message_id").distinct()
        leaves = rooted.join(parents, keys, "left_anti")
        leaves = leaves.withColumn("branch_score", F.col("total") / F.col("length"))
        order = [F.desc("branch_score"), F.desc("length"), F.asc("message_id")]
        paths = top_n_per_group(leaves, ["conv_id"], order, max_branches).selectExpr(
            *keys, "position AS branch", "branch_score", "length - 1 AS turn"
        )
        for ancestors in reversed(ancestor_tables):
            paths = _with_ancestors(paths, ancestors)
        turns = paths.join(messages, keys)
        return materialize(
            turns.select(
                "conv_id",
                "branch",
                "branch_score",
                "turn",
                "message_id",
                "role",
                "text",
            )
        )


def _build_ancestor_tables(
    messages: DataFrame, scratch: Workspace
) -> tuple[list[DataFrame], DataFrame]:
    """Return ``ancestor`` tables for distances 1, 2, 4, ... and all messages that reach a root.

    ``length`` and ``total`` are the message count and score sum on the path up to the ancestor
    (exclusive) or root (inclusive). Each iteration processes only the messages that have not
    reached a root, and the loop stops when none remain or their count stops decreasing.
    """
    parents = messages.selectExpr(
        "conv_id", "message_id AS parent_id", "message_id AS ancestor"
    )
    next_level = lookup_join(messages, parents, ["conv_id", "parent_id"]).selectExpr(
        "conv_id", "message_id", "ancestor", "1L AS length", "score AS total"
    )
    ancestor_tables = []
    rooted = []
    previous_count = None
    while True:
        level = scratch.keep(next_level)
        rooted.append(level.where("ancestor IS NULL"))
        pending = level.where("ancestor IS NOT NULL")
        if (pending_count := pending.count()) in (0, previous_count):
            return ancestor_tables, union_by_name(rooted)
        ancestor_tables.append(pending)
        ancestors = union_by_name([pending, *rooted]).toDF(
            "conv_id", "ancestor", "next", "more", "gain"
        )
        next_level = lookup_join(
            pending, ancestors, ["conv_id", "ancestor"], "inner"
        ).selectExpr(
            "conv_id",
            "message_id",
            "next AS ancestor",
            "length + more AS length",
            "total + gain AS total",
        )
        previous_count = pending_count


def _with_ancestors(paths: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Extend each path with a row for every message's ancestor in ``ancestors``, if any."""
    message = F.struct("message_id", "turn")
    ancestor = F.struct(
        F.col("ancestor").alias("message_id"),
        (F.col("turn") - F.col("length")).alias("turn"),
    )
    return (
        paths.join(ancestors, ["conv_id", "message_id"], "left")
        .select(
            "conv_id", "branch", "branch_score", F.inline(F.array(message, ancestor))
        )
        .where("message_id IS NOT NULL")
    )


def format_branches(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each path from ``select_best_branches`` as one conversation.

    Returns ``conv_id``, ``branch``, ``branch_score``, ``n_turns``, ``text`` and ``loss_spans``: the
    ``(start, end)`` code point offsets of each text whose role is in ``learned_roles``. Null roles
    and texts are treated as empty. Nothing is truncated, so each path must fit in one row.
    """
    role, text = (
        template.escape(F.coalesce(name, F.lit(""))) for name in ("role", "text")
    )
    keys = ["conv_id", "branch"]
    parts = turns.select(
        *keys,
        "branch_score",
        "turn",
        F.col("role").isin(*template.learned_roles).alias("is_learned"),
        F.concat(F.lit(template.turn_start), role, F.lit(template.role_end)).alias(
            "head"
        ),
        text.alias("body"),
    )
    formatted = F.concat("head", "body", F.lit(template.turn_end))
    running_length = F.sum(F.length(formatted)).over(
        Window.partitionBy(*keys).orderBy("turn")
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", formatted.alias("written")))
    )
    return (
        parts.withColumn("end", (running_length - len(template.turn_end)).cast("int"))
        .groupBy(*keys)
        .agg(
            F.first("branch_score").alias("branch_score"),
            F.count("*").alias("n_turns"),
            F.array_join(sorted_turns["written"], "").alias("text"),
            F.sort_array(F.collect_list(F.when(F.col("is_learned"), span))).alias(
                "loss_spans"
            ),
        )
    )
