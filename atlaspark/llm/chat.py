"""Chat formatting: one training example for every assistant turn.

A turn is written as ``### role: text</turn>`` and a line end.  Inside roles
and texts, ``\\``, ``#`` and ``<`` (and ``:`` in roles) are written as ``\\b``,
``\\h``, ``\\l`` and ``\\c``, so the marks of the template occur nowhere else and
every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, AFTER_ROLE, END = "### ", ": ", "</turn>\n"
_CODES = (("\\", "\\b"), ("#", "\\h"), ("<", "\\l"), (":", "\\c"))


def escape(text: Column, role: bool = False) -> Column:
    """Replace the template's marks inside a text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for plain, code in _CODES if role else _CODES[:3]:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    for plain, code in reversed(_CODES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def training_examples(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Expand conversations: each assistant turn, with all turns before it as context.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns
    are ordered by ``turn`` (nulls first), ties by role and text; repeated rows
    stay.  Rows with a null conv_id form one conversation.  A conversation that
    ends with other turns gives one more example with nothing to train on, so
    that the last example always holds the whole conversation.  An empty table
    gives no rows.

    Returns conv_id, example (from 1), last, formatted, loss_start and
    loss_chars: only that part of ``formatted`` (code points from 0) is trained.
    """
    written = F.struct("turn", (F.col("role") == trained_role).alias("trained"), F.concat(
        F.lit(HEAD), escape(F.col("role"), role=True), F.lit(AFTER_ROLE)).alias("head"), escape(F.col("text")).alias("body"))
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(written)).alias("turns"))
    ends = F.expr("filter(sequence(1, size(turns)), i -> coalesce(turns[i - 1].trained, false) OR i = size(turns))")
    found = (talks.withColumn("lines", F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))))
             .select("conv_id", "turns", "lines", F.posexplode(ends).alias("at", "end")))
    target = F.expr("turns[end - 1]")
    before = F.array_join(F.slice("lines", F.lit(1), F.col("end") - 1), "")
    trained = F.coalesce(target["trained"], F.lit(False))
    return found.select(
        "conv_id", (F.col("at") + 1).alias("example"), (F.col("end") == F.size("turns")).alias("last"),
        before.alias("before"), target.alias("target"), trained.alias("trained")).select(
        "conv_id", "example", "last", F.concat("before", "target.head", "target.body", F.lit(END)).alias("formatted"),
        (F.length("before") + F.length("target.head")).alias("loss_start"),
        F.when(F.col("trained"), F.length("target.body")).otherwise(0).alias("loss_chars"))


def read_turns(formatted: Column) -> Column:
    """Roles and texts of the turns of a formatted example, as an array of structs."""
    lines = F.filter(F.split(formatted, END), lambda x: x != "")
    return F.transform(lines, lambda x: F.struct(
        unescape(F.substring_index(F.substring(x, len(HEAD) + 1, 1 << 30), AFTER_ROLE, 1)).alias("role"),
        unescape(F.substring(x, F.locate(AFTER_ROLE, x) + len(AFTER_ROLE), F.lit(1 << 30))).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read each conversation back from its examples and digest what they say and what they train.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, each
    followed by a line end), loss_chars, loss_sha256 (all trained text, in
    order) and formatted_chars (over all examples).
    """
    trained = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_chars"))
    parts = examples.select("conv_id", "example", unescape(trained).alias("trained"), F.length("formatted").alias("chars"),
                            F.when(F.col("last"), F.col("formatted")).alias("whole"))
    talks = parts.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("example", "trained"))).alias("trained"),
        F.collect_list("whole")[0].alias("whole"), F.sum("chars").alias("formatted_chars"))
    talks = talks.select("conv_id", "formatted_chars", read_turns(F.col("whole")).alias("turns"),
                         F.array_join(F.col("trained.trained"), "").alias("trained"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return talks.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                        "formatted_chars")
