"""Conversations as one marked-up text each, with the parts a model is trained to write.

A message is `<|im_start|>role`, a line feed, its text, `<|im_end|>` and a line feed. Turns in a row by
one role share a message, with `<|im_next|>` between them. Texts can't forge a mark: inside them a
backslash stands between `<` and `|`, one more than the text itself had there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEXT, FEED = "<|im_start|>", "<|im_end|>\n", "<|im_next|>", "<|feed|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    learn: str = "assistant",
) -> DataFrame:
    """One row per conversation: its key, `formatted`, and `parts`.

    Joined, the texts of `parts` are `formatted`; those with `loss` are the escaped texts of role
    `learn`. Turns go by number, null first; equal numbers by role and text. Null roles and texts
    count as empty, rows with a null key form one conversation, and repeated rows are repeated turns.
    """
    rows = turns.select(
        F.col(conversation).alias("key"),
        F.struct(
            F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
        ).alias("t"),
    )
    sorted_turns = rows.groupBy("key").agg(F.sort_array(F.collect_list("t")).alias("t"))
    at = lambda i: F.element_at("t", i)
    # First places of messages: where the role differs from the one before.
    first = F.filter(F.sequence(F.lit(1), F.size("t")), lambda i: (i == 1) | (at(i).role != at(F.greatest(i - 1, F.lit(1))).role))
    messages = sorted_turns.withColumn("first", first)
    part = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
    mark = lambda value: part(value, F.lit(False))

    def message(begin: Column, k: Column) -> Column:
        end = F.coalesce(F.get("first", k + 1), F.size("t") + 1)
        own = F.slice("t", begin, end - begin)
        name = F.replace(escape(at(begin).role), F.lit("\n"), F.lit(FEED))
        texts = F.flatten(F.transform(own, lambda t, i: F.array(
            mark(F.when(i == 0, F.concat(F.lit(START), name, F.lit("\n"))).otherwise(F.lit(NEXT))),
            part(escape(t.text), t.role == learn),
        )))
        return F.concat(texts, F.array(mark(F.lit(END))))

    out = messages.select("key", F.flatten(F.transform("first", message)).alias("parts"))
    return out.select(F.col("key").alias(conversation), F.array_join("parts.text", "").alias("formatted"), "parts")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before."""
    messages = F.slice(F.split(formatted, r"<\|im_start\|>", -1), 2, F.length(formatted) + 1)

    def turns(message: Column) -> Column:
        role = F.substring_index(message, "\n", 1)
        body = F.substring(message, F.length(role) + 2, F.length(message) - F.length(role) - 1 - len(END))
        own = unescape(F.replace(role, F.lit(FEED), F.lit("\n")))
        return F.transform(F.split(body, r"<\|im_next\|>", -1), lambda t: F.struct(own.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(messages, turns))


def learned_text(parts: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(parts, lambda p: p.loss), lambda p: unescape(p.text)), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: turns and learned text, counted and hashed."""
    out = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("parts")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    line = lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    return out.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
