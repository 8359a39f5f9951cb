"""Conversations as training examples: one for every reply, with all turns before it as context.

A turn is written between marks that name its role. Control strings inside a role or a text are escaped
by a backslash after their first character, so a mark in the output always is a real one, and reading an
example back gives every text unchanged. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that the template, or vocabularies for chats, take as control tokens.
CONTROLS = (START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")


def _after_first(escaped: str) -> str:
    """A pattern for the first character of each control string when backslashes and its rest follow."""
    return "|".join(rf"{re.escape(c[0])}(?={escaped}{re.escape(c[1:])})" for c in CONTROLS)


def escape(text: Column) -> Column:
    """``text`` with one backslash more after the first character of each control string."""
    return F.regexp_replace(text, f"({_after_first(r'\\*')})", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, rf"({_after_first(r'\\+')})\\", "$1")


def format_examples(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", target_role: str = "assistant") -> DataFrame:
    """One row for every turn of ``target_role``: all turns up to it as one text, of which only it is to be learned.

    Columns: the id, ``n_turns``, ``text``, ``target_start`` and ``target_chars``, the place of the reply in
    ``text`` in characters, its closing mark excluded. Turns after the last reply come as one more example
    without a target (0 characters at the end), so every turn is in the output. Turns go by their number,
    null first, and rows with equal numbers by role and text; each repeated row is a turn. Null texts and
    roles are empty. Rows with a null id form one conversation. Each example holds its whole context, so
    the output of a conversation grows with the square of its turns. Other columns are not read.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    head = F.concat(F.lit(START), escape(role), F.lit(MIDDLE))
    rows = turns.select(
        F.col(id_col).alias("id"),
        F.struct(F.col(turn_col).alias("turn"), role.alias("role"), escape(text).alias("body"), head.alias("head")).alias("t"),
    )
    whole = rows.groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    last = F.size("turns") - 1
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: (F.get("turns", i)["role"] == target_role) | (i == last))
    written = F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END)))
    examples = whole.select("id", "turns", written.alias("written"), F.explode(ends).alias("at"))
    reply = F.get("turns", F.col("at"))
    joined = examples.select("id", (F.col("at") + 1).cast("long").alias("n_turns"), F.array_join(F.slice("written", 1, F.col("at") + 1), "").alias("text"), reply.alias("reply"))
    chars = F.when(F.col("reply.role") == target_role, F.length("reply.body")).otherwise(0)
    start = F.length("text") - F.when(F.col("reply.role") == target_role, chars + len(END)).otherwise(0)
    return joined.select(F.col("id").alias(id_col), "n_turns", "text", start.cast("long").alias("target_start"), chars.cast("long").alias("target_chars"))


def read_turns(text: Column) -> Column:
    """The turns of an example's text, as an array of ``role`` and ``text``."""
    inner = F.substring(text, len(START) + 1, F.length(text) - len(START + END))
    part = lambda turn, i: unescape(F.get(F.split(turn, re.escape(MIDDLE), -1), F.lit(i)))
    return F.transform(F.split(inner, re.escape(END + START), -1), lambda t: F.struct(part(t, 0).alias("role"), part(t, 1).alias("text")))


def read_target(text: Column, start: Column, chars: Column) -> Column:
    """The reply that an example trains, unescaped."""
    return unescape(F.substring(text, start + 1, chars))


def summarize_examples(examples: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation, from its examples alone: what was said, and what is learned from it.

    Columns: the id, ``n_turns``, ``turns_sha256`` (of role, line end, text, line end for each turn),
    ``loss_chars`` and ``loss_sha256`` (of all replies, joined), and ``formatted_chars`` of all examples.
    """
    target = F.struct("n_turns", read_target(F.col("text"), F.col("target_start"), F.col("target_chars")).alias("reply"))
    whole = examples.groupBy(F.col(id_col)).agg(
        F.max(F.struct("n_turns", "text")).alias("longest"), F.sort_array(F.collect_list(target)).alias("targets"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"),
    )
    said = F.array_join(F.transform(read_turns(F.col("longest.text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("targets.reply", "")
    return whole.select(
        id_col, "longest.n_turns", F.sha2(said, 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
    )
