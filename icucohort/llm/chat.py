"""Chat formatting with a loss mask, checked by parsing the result.

A conversation is rendered as ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` with a line break for each turn. A deterministic parser reads the rendered text
back; if it doesn't find the same turns, texts and roles are escaped and rendered again, after
which it always does. Escaping adds a backslash in ``<|``, ``<\\|``, ``<\\\\|`` and so on, so no control
string is left in a text; the parser takes one away. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END + "\n"))), "")


def parsed(formatted: Column) -> Column:
    """Turns (role, text) of a rendered conversation: each ``START`` opens one, the first
    ``END`` after it closes it."""
    pieces = F.split(formatted, r"<\|im_start\|>")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.substring(piece, F.length(role) + 2, F.length(piece))
        return F.struct(F.coalesce(F.try_url_decode(role), role).alias("role"),
                        unescaped(F.substring_index(body, END, 1)).alias("text"))

    return F.transform(F.slice(pieces, 2, F.size(pieces)), turn)


def _spans(turns: Column) -> Column:
    """Start and length of each learned text in the rendered turns."""
    def add(so_far: Column, t: Column) -> Column:
        start = so_far["end"] + len(START) + F.length(t["role"]) + 1
        span = F.array(F.struct(start.alias("start"), F.length(t["text"]).alias("length")))
        return F.struct((start + F.length(t["text"]) + len(END) + 1).alias("end"),
                        F.when(t["role"] == LEARNED_ROLE, F.concat(so_far["spans"], span))
                        .otherwise(so_far["spans"]).alias("spans"))

    none = F.lit(None).cast("array<struct<start:int,length:int>>")
    zero = F.struct(F.lit(0).alias("end"), F.coalesce(none, F.array().cast("array<struct<start:int,length:int>>")).alias("spans"))
    return F.aggregate(turns, zero, add, lambda done: done["spans"])


def format_conversations(rows: DataFrame) -> DataFrame:
    """One formatted text for each conversation, with the spans that count for the loss.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns
    follow ``turn`` (null first), equal ones role and text; repeated rows are turns of their
    own. Null roles and texts count as empty. Rows without ``conv_id`` form one conversation.
    A conversation is one training text, so one task holds it whole. Returns ``conv_id``,
    ``formatted`` and ``loss_spans``: start (from 0) and length, in characters of
    ``formatted``, of each assistant text. An empty table gives no rows.
    """
    of = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    ordered = F.sort_array(F.collect_list(F.struct("turn", of("role"), of("text"))))
    turns = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    escape = lambda t: F.struct(F.url_encode(t["role"]).alias("role"), escaped(t["text"]).alias("text"))
    whole = rows.groupBy("conv_id").agg(turns.alias("turns"))
    whole = whole.withColumn("safe", parsed(_rendered(F.col("turns"))) == F.col("turns"))
    shown = whole.select("conv_id", F.when(F.col("safe"), F.col("turns"))
                         .otherwise(F.transform("turns", escape)).alias("shown"))
    return shown.select("conv_id", _rendered(F.col("shown")).alias("formatted"), _spans(F.col("shown")).alias("loss_spans"))


def loss_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, unescaped, in order."""
    return F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"])))
