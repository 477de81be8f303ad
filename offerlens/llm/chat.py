"""Chat formatting: conversations as one training text each, with what to learn marked.

A role's adjacent turns share one block::

    <user>
    first text<next>second text</turn>
    <assistant>
    answer</turn>

Angle brackets in roles and texts are escaped, so every bracket in the output
is a mark and the original turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEXT, END = "<next>", "</turn>\n"
# Escapes, in the order in which they are applied; they are undone in the reverse order.
ESCAPES = (("\\", "\\e"), ("<", "\\l"), (">", "\\g"))


def escaped(text: Column) -> Column:
    """``text`` without angle brackets."""
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_chats(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                 learn: str = "assistant") -> DataFrame:
    """One row per conversation: ``conversation``, ``segments`` and ``formatted``.

    ``segments`` are the parts of the formatted text in order, each with
    ``learn``: whether it is under the loss mask, as every text of the role
    ``learn`` is; ``formatted`` joins them. Turns are ordered by turn number
    (nulls first), then role, then text; repeated rows are repeated turns. Null
    roles and texts count as empty; rows without a conversation id form a
    conversation of their own. An empty table gives no rows, and other columns
    are ignored.
    """
    rows = df.select(F.col(conversation).alias("conversation"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")).alias("row"))
    turns = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("row")).alias("turns"))

    def parts(row: Column, i: Column) -> Column:
        same = (i > 0) & (F.get("turns", i - 1)["role"] == row["role"])
        opening = F.when(same, F.lit(NEXT)).otherwise(F.concat(
            F.when(i > 0, F.lit(END)).otherwise(F.lit("")), F.lit("<"), escaped(row["role"]), F.lit(">\n")))
        return F.array(F.struct(opening.alias("text"), F.lit(False).alias("learn")),
                       F.struct(escaped(row["text"]).alias("text"), (row["role"] == learn).alias("learn")))

    end = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("learn")))
    segments = F.concat(F.flatten(F.transform("turns", parts)), end)
    return (turns.select("conversation", segments.alias("segments"))
            .withColumn("formatted", F.array_join(F.col("segments.text"), "")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of role and text."""
    blocks = F.split(formatted, END)
    blocks = F.slice(blocks, F.lit(1), F.size(blocks) - 1)

    def turns(block: Column) -> Column:
        header = F.instr(block, ">\n")
        role = F.substring(block, F.lit(2), header - 2)
        body = F.substring(block, header + 2, F.length(block))
        return F.transform(F.split(body, NEXT), lambda x: F.struct(unescaped(role).alias("role"), unescaped(x).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, in order and unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda x: x["learn"]), lambda x: unescaped(x["text"])), "")


def chat_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as counts and digests."""
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return (formatted.select("conversation", "formatted", read_turns(F.col("formatted")).alias("turns"),
                             learned_text(F.col("segments")).alias("learned"))
            .select(F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars")))
