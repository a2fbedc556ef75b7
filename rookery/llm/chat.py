"""Chat conversations as training texts, with the spans that the loss covers.

All steps are Spark expressions.  The turns of a conversation are collected and sorted, runs of
turns of one role become one block, and the blocks are concatenated::

    <|turn|>user<|text|>Hello<|text|>Are you there?<|end|><|turn|>assistant<|text|>Yes.<|end|>

A merged block still marks where each of its turns begins, and control strings inside texts are
escaped, so ``read_back`` recovers every turn exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: The first character of a control string, and what must follow it, maybe after escapes.  Besides this format's own marks
#: these are the ones that tokenizers of common chat models turn into special tokens.
_FIRST, _REST = r"([<\[])", r"\\*(?:\||/?s>|/?INST\]))"
#: Roles whose texts are trained on.
TRAINED = ("assistant",)


def escape(text: Column) -> Column:
    """Put a backslash after the first character of each control string, and one more where there are some already."""
    return F.regexp_replace(text, f"{_FIRST}(?={_REST}", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"{_FIRST}\\(?={_REST}", "$1")


def format_chats(turns: DataFrame, trained: tuple[str, ...] = TRAINED) -> DataFrame:
    """Format (id, turn, role, text) rows, one row a conversation: (id, formatted, loss).

    ``loss`` lists the (start, length) of every text of a trained role in ``formatted``, in characters from 0;
    marks aren't trained on.  Turns are ordered by ``turn``, nulls first, then by role and text, and repeated rows
    are turns of their own.  Null texts and roles are empty ones.  Rows without an id are one conversation, whose
    id is null, and an empty table gives no rows.  A conversation is one row, so it has to fit in one task's memory.
    """
    filled = lambda c: F.coalesce(F.col(c), F.lit(""))
    rows = turns.toDF("id", "turn", "role", "text").select("id", F.struct("turn", filled("role").alias("role"), filled("text").alias("text")).alias("t"))
    chats = rows.groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    role = lambda i: F.get("turns", i)["role"]
    # Places where another role begins, with the end of the conversation last.
    starts = F.filter(F.sequence(F.lit(0), F.size("turns")), lambda i: (i == 0) | (i == F.size("turns")) | (role(i) != role(i - 1)))
    chats = chats.withColumn("starts", starts)
    blocks = F.transform(F.slice("starts", F.lit(1), F.size("starts") - 1), lambda start, k: F.struct(
        role(start).alias("role"), F.transform(F.slice("turns", start + 1, F.get("starts", k + 1) - start), lambda t: escape(t["text"])).alias("texts")))
    chats = chats.select("id", blocks.alias("blocks"))
    head = lambda b: F.concat(F.lit(TURN), escape(b["role"]))
    whole = F.array_join(F.transform("blocks", lambda b: F.concat(
        head(b), F.lit(TEXT), F.array_join(b["texts"], TEXT), F.lit(END))), "")
    # Every text with the number of characters between it and the one before.
    pieces = F.flatten(F.transform("blocks", lambda b, k: F.transform(b["texts"], lambda t, i: F.struct(
        (F.when(i > 0, 0).otherwise(F.char_length(head(b)) + F.when(k > 0, len(END)).otherwise(0)) + len(TEXT)).alias("gap"),
        F.char_length(t).alias("length"), b["role"].isin(*trained).alias("trained")))))
    begin = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans"))

    def place(s: Column, p: Column) -> Column:
        start = s["at"] + p["gap"]
        span = F.array(F.struct(start.alias("start"), p["length"].alias("length")))
        return F.struct((start + p["length"]).alias("at"), F.when(p["trained"], F.concat(s["spans"], span)).otherwise(s["spans"]).alias("spans"))

    return chats.select("id", whole.alias("formatted"), F.aggregate(pieces, begin, place)["spans"].alias("loss"))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order: array of (role, text)."""
    def turns(block: Column) -> Column:
        parts = F.split(block, r"<\|text\|>", -1)
        return F.transform(F.slice(parts, F.lit(2), F.size(parts) - 1), lambda t: F.struct(unescape(F.get(parts, F.lit(0))).alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, r"<\|end\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), lambda b: turns(F.substring(b, len(TURN) + 1, 2 ** 31 - 1))))


def trained_text(formatted: Column, loss: Column) -> Column:
    """All text that the loss covers, unescaped and joined."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def digest_chats(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what their formatted texts hold, one row a conversation.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline, and ``loss_sha256`` the text
    that the loss covers, which has ``loss_chars`` characters.
    """
    chats = format_chats(turns).withColumn("turns", read_back(F.col("formatted"))).withColumn("trained", trained_text(F.col("formatted"), F.col("loss")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(F.col("id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                        F.char_length("formatted").cast("long").alias("formatted_chars"))
