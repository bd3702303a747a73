"""Conversations as training texts, with the part that the loss counts.

A turn reads ``<turn:role>text</turn>`` and ends its line.  ``parse_turns`` is
the grammar of such a text.  Every turn is rendered, parsed and compared with
its source; where they differ, the text holds a mark of the grammar, and a
backslash after the ``<`` of its marks tells them apart.  Marks that have such
backslashes already get one more, so nothing is lost.  At last the whole
conversation is parsed and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn:", "</turn>"


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(turn:|/turn>)", r"<\\$1$2")


def plain_text(text: Column) -> Column:
    """A text without the backslashes that its formatting added."""
    return F.regexp_replace(text, r"<\\(\\*)(turn:|/turn>)", "<$1$2")


def _rendered(role: Column, text: Column) -> Column:
    # an encoded role holds no mark, whatever its name
    return F.concat(F.lit(OPEN), F.url_encode(role), F.lit(">"), text, F.lit(CLOSE + "\n"))


def parse_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of role and text."""
    def turn(piece: Column) -> Column:
        body = F.substring_index(piece, CLOSE, 1)
        return F.struct(F.url_decode(F.substring_index(piece, ">", 1)).alias("role"),
                        plain_text(F.substr(body, F.instr(body, ">") + 1)).alias("text"))

    pieces = F.split(text, OPEN)
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def formatted_text(parts: Column) -> Column:
    """The whole text of ``format_conversations``' parts."""
    return F.array_join(F.transform(parts, lambda p: p["text"]), "")


def loss_text(parts: Column) -> Column:
    """What the loss counts, as the model reads it."""
    return F.array_join(F.transform(F.filter(parts, lambda p: p["loss"]), lambda p: p["text"]), "")


def format_conversations(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", trained: str = "assistant") -> DataFrame:
    """One row per conversation: its key and ``parts``, an array of text and loss.

    The parts make up the formatted text in order; ``loss`` is true for the
    texts of the role ``trained``, without their marks.  Turns are in the order
    of ``turn``, null first, then of role and text; repeated rows are turns of
    their own.  Null roles and texts count as empty.  A conversation is one
    training text, so all of it has to fit into one row.
    """
    column = lambda name: F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))
    rows = df.select(F.col(f"`{conversation}`").alias("key"), F.col(f"`{turn}`").alias("turn"),
                     column(role).alias("role"), column(text).alias("text"))
    source = F.array(F.struct("role", "text"))
    rows = rows.withColumn("body", F.when(
        parse_turns(_rendered(F.col("role"), F.col("text"))) == source, F.col("text")).otherwise(_escaped(F.col("text"))))
    talks = rows.groupBy("key").agg(F.sort_array(F.collect_list(
        F.struct("turn", "role", "body", F.xxhash64("role", "text").alias("digest")))).alias("turns"))

    def parts(t: Column) -> Column:
        part = lambda value, loss: F.struct(value.alias("text"), F.lit(loss).alias("loss"))
        head = F.concat(F.lit(OPEN), F.url_encode(t["role"]), F.lit(">"))
        return F.when(t["role"] == trained, F.array(part(head, False), part(t["body"], True), part(F.lit(CLOSE + "\n"), False))
                      ).otherwise(F.array(part(_rendered(t["role"], t["body"]), False)))

    made = talks.select("key", F.flatten(F.transform("turns", parts)).alias("parts"), F.transform("turns", lambda t: t["digest"]).alias("source"))
    found = F.transform(parse_turns(formatted_text(F.col("parts"))), lambda t: F.xxhash64(t["role"], t["text"]))
    return made.select(F.col("key").alias(conversation), F.when(found == F.col("source"), F.col("parts")).otherwise(
        F.raise_error(F.lit("a formatted conversation doesn't read back as its source"))).alias("parts"))
