"""Formatting conversations as marked-up text that reads back exactly.

A turn becomes ``<|im_start|>role``, a line break, its text and ``<|im_end|>``, then a
line break. Every string of the form ``<|name|>`` counts as control text to the reader. A
turn is first written as it is and read back; if what comes back differs, its control
strings are escaped by a backslash after the ``<``. Reading takes one backslash away, so
texts that hold escaped strings already survive as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_CONTROL = r"<\|\w+\|>"


def escape(text: Column) -> Column:
    """The text with one more backslash in every ``<|``, ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role(role: Column) -> Column:
    """A role on one line: backslashes become ``\\s``, line breaks ``\\n``."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def _read_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def read_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of (role, text).

    Control strings split the text into pieces; in well-formed text every second piece is
    a turn, its role up to the first line break and its text after that.
    """
    pieces = F.filter(F.split(formatted, _CONTROL, -1), lambda _, i: i % 2 == 1)
    return F.transform(pieces, lambda p: F.struct(
        _read_role(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.regexp_replace(p, r"\A[^\n]*\n", "")).alias("text")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns go by
    number, equal numbers by role and text; null roles and texts count as empty, repeated
    rows as turns of their own. ``loss_spans`` lists start and length, in characters of
    ``formatted``, of each assistant text, for a training loss on the replies alone.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = F.concat(F.lit(START), F.col("role"), F.lit("\n"), F.col("text"), F.lit(END + "\n"))
    same = read_turns(plain) == F.array(F.struct("role", "text"))
    said = (said.withColumn("same", same)
            .withColumn("head", F.concat(F.lit(START), F.when(F.col("same"), F.col("role")).otherwise(
                _role(F.col("role"))), F.lit("\n")))
            .withColumn("body", F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text")))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tail = len(END) + 1
    placed = (said.withColumn("number", F.row_number().over(order))
              .withColumn("stop", F.sum(F.length("head") + F.length("body") + tail).over(so_far) - tail))
    span = F.struct((F.col("stop") - F.length("body")).alias("start"), F.length("body").alias("length"))
    grouped = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "number", F.concat("head", "body", F.lit(END + "\n")).alias("line"),
        F.when(F.col("role") == "assistant", span).alias("span")))).alias("lines"))
    return grouped.select(
        "conv_id", F.array_join(F.col("lines.line"), "").alias("formatted"),
        F.filter(F.col("lines.span"), lambda s: s.isNotNull()).alias("loss_spans"))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations say when read back: turn counts, lengths and digests."""
    back = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
