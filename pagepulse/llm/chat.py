"""Training examples from conversations: one for each reply, with all turns before it.

    <|turn|>role
    text<|end|>

marks a turn. A marker or other control string within a text gets a backslash after its
first character, and one that has backslashes there gets one more, so texts come back as
they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
#: What follows the first character of the control strings of common chat templates.
CONTROL = r"(/?s>|/?INST\]|<?/?SYS>>?|\|\w+\|>)"


def escape(text: Column) -> Column:
    """Null is the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"([<\[])(\\*){CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", r"$1$2$3")


def escape_role(role: Column) -> Column:
    """A role takes one line of its own."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def reply_examples(turns: DataFrame, trained: str = "assistant") -> DataFrame:
    """``conv_id, example, text, loss_start, loss_chars``: one row for each turn of the ``trained`` role.

    ``text`` holds all turns up to this one; only the reply, ``loss_chars`` characters from
    ``loss_start`` on, is trained. If a conversation ends with another role, a last row with
    nothing to train holds all of it, so no turn is lost. Turns are ordered by ``turn``, then
    role and text, nulls first; repeated rows are turns of their own. A null role or text is
    empty. Turns without a conversation id form one conversation. Other columns are not read.
    """
    row = F.struct("turn", "role", "text")
    marked = lambda t: F.concat(F.lit(TURN), escape_role(t.role), F.lit("\n"), escape(t.text), F.lit(END + "\n"))
    talks = (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
             .withColumn("marked", F.transform("turns", marked)))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")),
                    lambda i: F.get("turns.role", i - 1).eqNullSafe(F.lit(trained)) | (i == F.size("turns")))
    examples = talks.select("conv_id", "turns.role", "marked", F.explode(ends).alias("example"))
    here = F.get("marked", F.col("example") - 1)
    start = len(TURN) + len(trained) + 1
    trains = F.get("role", F.col("example") - 1).eqNullSafe(F.lit(trained))
    before = F.array_join(F.slice("marked", 1, F.col("example") - 1), "")
    return examples.select("conv_id", "example", F.concat(before, here).alias("text"),
                           F.when(trains, F.length(before) + start).otherwise(0).alias("loss_start"),
                           F.when(trains, F.length(here) - start - len(END) - 1).otherwise(0).alias("loss_chars"))


def read_examples(examples: DataFrame) -> DataFrame:
    """``conv_id, turns, trained, formatted_chars`` of every conversation, read back from its examples.

    ``turns`` are structs of role and text, ``trained`` the trained texts in order, both as
    they were before formatting; ``formatted_chars`` is the length of all examples together.
    """
    reply = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_chars")))
    talks = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.sum(F.length("text")).alias("formatted_chars"),
        F.array_sort(F.collect_list(F.when(F.col("loss_start") > 0, F.struct("example", reply.alias("text"))))).alias("trained"))
    parts = F.filter(F.split("text", r"<\|end\|>\n", -1), lambda t: t != "")
    read = lambda t: F.struct(unescape_role(F.substring(F.substring_index(t, "\n", 1), len(TURN) + 1, 2**31 - 1)).alias("role"),
                              unescape(F.substring(t, F.instr(t, "\n") + 1, 2**31 - 1)).alias("text"))
    return talks.select("conv_id", F.transform(parts, read).alias("turns"), F.col("trained.text").alias("trained"), "formatted_chars")
