"""Turn conversations into training examples, one for each assistant reply.

Every assistant turn becomes an example of its own: all turns before it are
context and only the reply is under the loss mask.  Turns after the last reply
are kept in one more example without a reply to train on, so the formatted
table holds every turn.  The last example of a conversation holds all of it,
so a conversation has to fit one row.

The template marks turns with strings that start with ``<|``.  A backslash
keeps such strings apart inside roles and texts, so nothing a user types can
open or close a turn, and reading gives back the exact text.

Turns are ordered by turn number, then role and text; repeated rows stay.  A
NULL role or text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage

TURN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_replies(conversations: DataFrame) -> DataFrame:
    """``(conv_id, last_turn, text, loss_start, loss_chars)`` per example.

    ``last_turn`` counts turns from 0.  The reply to train on is the
    ``loss_chars`` characters of ``text`` from ``loss_start``, also from 0.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    marked = whole.select(
        "conv_id",
        "turns",
        F.transform(
            "turns", lambda t: F.concat(F.lit(TURN), escape(t.role), F.lit(TEXT), escape(t.text), F.lit(END))
        ).alias("marked"),
    )
    examples = marked.select("conv_id", "turns", "marked", F.posexplode("turns").alias("last_turn", "reply")).filter(
        (F.col("reply.role") == ASSISTANT) | (F.col("last_turn") == F.size("turns") - 1)
    )
    context = F.array_join(F.slice("marked", F.lit(1), F.col("last_turn")), "")
    trained = F.col("reply.role") == ASSISTANT
    return examples.select(
        "conv_id",
        "last_turn",
        F.concat(context, F.element_at("marked", F.col("last_turn") + 1)).alias("text"),
        F.length(F.concat(context, F.lit(TURN + ASSISTANT + TEXT))).alias("loss_start"),
        F.when(trained, F.length(escape(F.col("reply.text")))).otherwise(0).alias("loss_chars"),
    )


def read_turns(text: Column) -> Column:
    """Roles and texts of a formatted example, as an array of structs."""
    parts = F.split(text, END.replace("|", "\\|"))
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda p: F.struct(
            unescape(F.substring_index(F.substr(p, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
            unescape(F.substring_index(p, TEXT, -1)).alias("text"),
        ),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and return a digest of each.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` all
    text under the loss mask.
    """
    examples = stage(format_replies(conversations), "chat-examples")
    reply = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_chars")))
    read = examples.groupBy("conv_id").agg(
        F.max_by("text", "last_turn").alias("all_turns"),
        F.array_sort(F.collect_list(F.struct("last_turn", reply.alias("reply")))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    read = read.select(
        "conv_id",
        read_turns(F.col("all_turns")).alias("turns"),
        F.array_join("replies.reply", "").alias("loss"),
        "formatted_chars",
    )
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
