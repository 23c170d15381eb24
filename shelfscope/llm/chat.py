"""Chat formatting: conversations as one marked-up text with a loss mask, in Spark expressions only.

A message is ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a
line break. Turns of the same role that follow one another become one message,
with ``<|turn|>`` between their texts. Texts can't forge these marks: a
backslash is put into every ``<|`` that they hold, and taken out when the
conversation is read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.text_blocks import quoted

START, END, NEXT = "<|im_start|>", "<|im_end|>\n", "<|turn|>"


def escape(text: Column) -> Column:
    """Text without ``<|``: one backslash more between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """``(id, segments, formatted)`` per conversation.

    ``segments`` are structs of ``text`` and ``trained``; their texts joined are
    ``formatted``. Only the texts of ``trained_role`` are trained, without marks.
    Turns are sorted by number; equal numbers by role, then text, and repeated
    rows stay. Null roles and texts count as empty, line breaks in a role as
    spaces, and turns without a conversation id form one conversation.
    """
    role = F.translate(F.coalesce(quoted(role_col), F.lit("")), "\r\n", "  ")
    rows = turns.select(quoted(id_col).alias("id"), F.struct(
        quoted(turn_col).alias("turn"), role.alias("role"), F.coalesce(quoted(text_col), F.lit("")).alias("text"),
    ).alias("turn"))
    sorted_turns = rows.groupBy("id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def segments(turn: Column, place: Column) -> Column:
        before = F.get("turns", place - 1)["role"]
        opened = F.concat(F.lit(START), escape(turn["role"]), F.lit("\n"))
        mark = F.when(place == 0, opened).when(before == turn["role"], F.lit(NEXT)).otherwise(F.concat(F.lit(END), opened))
        return F.array(_segment(mark, F.lit(False)), _segment(escape(turn["text"]), turn["role"] == trained_role))

    parts = F.concat(F.flatten(F.transform("turns", segments)), F.array(_segment(F.lit(END), F.lit(False))))
    return sorted_turns.select("id", parts.alias("segments")).select(
        F.col("id").alias(id_col), "segments", F.array_join("segments.text", "").alias("formatted"))


def _segment(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("trained"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``(role, text)``, as they were before formatting."""
    def turns(message: Column) -> Column:
        role = F.substring_index(message, "\n", 1)
        body = message.substr(F.length(role) + 2, F.length(message))
        return F.transform(F.split(body, r"<\|turn\|>"), lambda text: F.struct(
            unescape(role).alias("role"), unescape(text).alias("text")))

    inner = formatted.substr(F.lit(len(START) + 1), F.length(formatted) - len(START) - len(END))
    messages = F.split(inner, r"<\|im_end\|>\n<\|im_start\|>")
    return F.flatten(F.transform(messages, turns))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and joined without separators."""
    trained = F.filter(segments, lambda s: s["trained"])
    return F.array_join(F.transform(trained, lambda s: unescape(s["text"])), "")
