r"""Conversations as one training text each, with a loss mask.

A message's content is a list of typed parts.  Text parts are written out;
image, audio and document parts become a placeholder in their place, and each
is recorded as an attachment with the number of tokens it expands to.

A turn is written ``<|role|>content<|end|>``.  Control strings within a text,
of this and other common templates, get a backslash after their first
character, and backslashes are doubled, so texts are read back exactly.

Turns are ordered by turn number, then role, then text.  Null roles, texts
and parts count as empty.  Repeated turns are turns of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CONTROL = ("<|", "</s>", "<s>", "[INST]", "[/INST]")
END = "<|end|>"
#: Tokens per image tile, second of audio and page of a document.
EXPANSION = {"image": 256, "audio": 25, "document": 600}


def escape(text: Column) -> Column:
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    for control in CONTROL:
        text = F.replace(text, F.lit(control), F.lit(control[0] + "\\" + control[1:]))
    return text


def unescape(text: Column) -> Column:
    for control in CONTROL:
        text = F.replace(text, F.lit(control[0] + "\\" + control[1:]), F.lit(control))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def flatten_parts(parts: Column) -> Column:
    """Content of a message whose parts have ``type``, ``text``, ``ref`` and ``units``."""
    def written(part):
        out = escape(part["text"])
        for kind in EXPANSION:
            out = F.when(part["type"] == kind, F.lit(f"<|{kind}|>")).otherwise(out)
        return out

    return F.array_join(F.transform(F.coalesce(parts, F.array().cast(PARTS)), written), "")


def attachments(parts: Column) -> Column:
    """Type, reference and expanded tokens of a message's attachments, in order."""
    def tokens(part):
        rate = F.lit(0)
        for kind, each in EXPANSION.items():
            rate = F.when(part["type"] == kind, F.lit(each)).otherwise(rate)
        return F.ceil(F.coalesce(part["units"], F.lit(1.0)) * rate).cast("long")

    files = F.filter(F.coalesce(parts, F.array().cast(PARTS)), lambda p: p["type"].isin(*EXPANSION))
    return F.transform(files, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), tokens(p).alias("tokens")))


PARTS = "array<struct<type:string,text:string,ref:string,units:double>>"


def text_parts(text: Column) -> Column:
    """A plain text as the only part of a message."""
    part = F.struct(
        F.lit("text").alias("type"), text.alias("text"),
        F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("units"),
    )
    return F.array(part)


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per ``conv_id`` from rows of ``turn``, ``role`` and ``parts``.

    ``formatted`` is the training text, ``loss`` the (start, length) of every
    assistant content in it, and ``attachments`` what its placeholders stand for.
    """
    rows = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        flatten_parts(F.col("parts")).alias("content"), attachments(F.col("parts")).alias("files"),
    ).withColumn("head", F.concat(F.lit("<|"), F.replace(F.replace("role", F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\p")), F.lit("|>")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    size = F.length("head") + F.length("content") + len(END)
    end = F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = rows.withColumn("start", end - size).select(
        "conv_id", F.struct("start", "role", "head", "content", "files").alias("turn")
    )
    turns = F.col("turns")
    return placed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "conv_id",
        F.array_join(F.transform(turns, lambda t: F.concat(t["head"], t["content"], F.lit(END))), "").alias("formatted"),
        F.transform(
            F.filter(turns, lambda t: t["role"] == "assistant"),
            lambda t: F.struct(
                (t["start"] + F.length(t["head"])).cast("int").alias("start"), F.length(t["content"]).alias("length")
            ),
        ).alias("loss"),
        F.flatten(F.transform(turns, lambda t: t["files"])).alias("attachments"),
    )


def read_back(conversations: DataFrame) -> DataFrame:
    """``turns`` (role and text) and ``loss_text``, recovered from the formatted text."""
    pieces = F.filter(F.split("formatted", r"<\|end\|>"), lambda p: p != "")

    def turn(piece):
        role = F.substring_index(F.substring(piece, 3, 2**31 - 1), "|>", 1)
        return F.struct(
            # between doubled backslashes every other escape stands for a bar
            F.array_join(F.transform(F.split(role, r"\\\\"), lambda s: F.replace(s, F.lit("\\p"), F.lit("|"))), "\\").alias("role"),
            unescape(F.substr(piece, F.length(role) + 5)).alias("text"),
        )

    masked = F.transform("loss", lambda s: unescape(F.substr(F.col("formatted"), s["start"] + 1, s["length"])))
    return conversations.withColumns({"turns": F.transform(pieces, turn), "loss_text": F.array_join(masked, "")})


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from its formatted text.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    messages = rows.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back(format_conversations(messages)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
