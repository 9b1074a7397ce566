"""Finding benchmark items in documents, also with other numbers, names or units in them.

Texts are turned into templates: a number, a unit after a number and a run of capitalised
words within a sentence each become a placeholder. Windows of a document's template are
joined with those of the items. Where most of an item's windows lie in order, the values in
its placeholders are compared: each value of the item must stand for one value in the
document. Windows of the plain words in lower case are joined too, since a copy in capitals
has no template to recognise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.rows import evaluate_once
from pagepulse.llm.common import stored

UNITS = ("mm", "cm", "m", "km", "mg", "g", "kg", "ml", "l", "s", "min", "h", "kmh", "mph", "inch", "inches", "feet", "miles",
         "pounds", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "cents", "dollars", "euros")
NUMBER, UNIT, NAME = "0", "1", "2"
#: What may stand between the digits of one number.
SEPARATOR = "[.,:/'\u2019]"
WITHIN_SENTENCE = r"(?<=[\p{L}\p{N},;] )"
#: Characters that Unicode keeps out of texts: one joins the parts of a value, one marks names.
JOINT, MARK = "\ufdd0", "\ufdd1"
BETWEEN_WORDS = rf"[^\p{{L}}\p{{N}}{JOINT}]+"
#: Item windows up to this many rows are sent to all executors.
SMALL_ROWS = 1_000_000


def template(text: Column) -> Column:
    """A text in lower case with one placeholder for each value.

    Digits occur in it as placeholders only. Repeated groups are possessive (``*+``), since Java
    takes a level of its stack for each repetition that it may have to undo.
    """
    text = F.regexp_replace(text, rf"\p{{N}}+(?:{SEPARATOR}\p{{N}}+)*+", NUMBER)
    text = F.regexp_replace(text, rf"(?<={NUMBER}\s?)(?:{'|'.join(sorted(UNITS, key=len, reverse=True))})(?![\p{{L}}\p{{N}}])", UNIT)
    # What stands before a name is looked at last, as most characters are no capitals.
    name = rf"\p{{Lu}}(?<=[\p{{L}}\p{{N}},;] \p{{Lu}})\p{{L}}*(?: \p{{Lu}}\p{{L}}*)*+"
    return F.lower(F.regexp_replace(text, name, NAME))


def values(text: Column) -> Column:
    """A text in lower case that takes as many words as its template: values of several parts are joined."""
    text = F.regexp_replace(text, rf"(?<=\p{{N}}){SEPARATOR}(?=\p{{N}})", JOINT)
    text = F.regexp_replace(text, rf"{WITHIN_SENTENCE}(?=\p{{Lu}})", MARK)
    text = F.regexp_replace(text, rf"({MARK}\p{{L}}+) (?={MARK})", f"$1{JOINT}")
    return F.lower(F.translate(text, MARK, ""))


def words(text: Column) -> Column:
    """The words of a text, without the empty strings that splitting leaves at its ends."""
    return F.filter(F.split(text, BETWEEN_WORDS), lambda w: w != "")


def windows(texts: DataFrame, width: int) -> DataFrame:
    """``id, place, window`` for every ``width`` words in a row of ``text``, of its template and as they are.

    Windows of the two kinds never equal each other.
    """
    def kind(text: Column, plain: bool) -> DataFrame:
        hashed = evaluate_once(texts, F.transform(words(text), lambda w: F.xxhash64(w)).alias("hashes"))
        return (hashed.where(F.size("hashes") >= width)
                .select("id", F.posexplode(F.transform(F.sequence(F.lit(1), F.size("hashes") - width + 1),
                                                       lambda i: F.xxhash64(F.slice("hashes", i, width), F.lit(plain)))).alias("place", "window"),
                        F.lit(plain).alias("plain")))

    return kind(template(F.col("text")), False).unionByName(kind(F.lower("text"), True))


def benchmark_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text", item_id: str = "item_id",
                    item_text: str = "text", width: int = 5, share: float = 0.5) -> DataFrame:
    """``id, item_id, word, matched, other_values`` for each document that holds a benchmark item.

    An item counts as held if at least ``share`` of its windows of ``width`` words follow each
    other in the document at the item's own distances and its placeholders' values agree.
    ``word`` is where it starts (from 0; negative if its beginning is cut off), ``matched``
    the share of its windows found there, and ``other_values`` tells that numbers, units or
    names differ. An item is also held if as many windows of its plain words are found,
    whatever is in capitals. The best place is reported. Null texts, texts of fewer than ``width``
    words and rows without an id give nothing; other columns are not read.
    """
    asked = stored(items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where("id is not null").distinct(), "items")
    wanted = stored(windows(asked, width).withColumnsRenamed({"id": "item", "place": "item_place"}), "item-windows")
    totals = wanted.groupBy("item", "plain").agg(F.countDistinct("item_place").alias("total"))
    near = F.broadcast(wanted) if wanted.count() <= SMALL_ROWS else wanted
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).where("id is not null")
    held = (windows(texts, width).drop("plain").join(near, "window").groupBy("id", "item", "plain", (F.col("place") - F.col("item_place")).alias("word"))
            .agg(F.collect_set("item_place").alias("places")))
    found = stored(held.join(totals, ["item", "plain"]).withColumn("matched", F.size("places") / F.col("total")).where(F.col("matched") >= share), "item-places")

    raw = evaluate_once(asked, words(values(F.col("text"))).alias("raw"), words(template(F.col("text"))).alias("marks"))
    marked = F.filter(F.transform("marks", lambda m, i: F.struct(i.alias("slot"), F.get("raw", i).alias("value"), m.alias("mark"))), lambda s: s.mark.rlike("[0-9]"))
    slots = raw.select(F.col("id").alias("item"), marked.alias("slots"))
    exact = found.where("plain").withColumn("other_values", F.lit(False))
    templates = stored(found.where("not plain").join(slots, "item"), "item-slots")
    if templates.isEmpty():
        agreed = exact
    else:
        # Only ids are sent to all executors: places and values of many documents would not fit.
        ids = templates.select("id").distinct()
        few = F.broadcast(ids) if templates.count() <= SMALL_ROWS else ids
        there = evaluate_once(texts.join(few, "id", "left_semi"), words(values(F.col("text"))).alias("raw")).drop("text")
        covered = F.filter("slots", lambda s: F.exists("places", lambda p: (s.slot >= p) & (s.slot < p + width)))
        pairs = F.array_distinct(F.transform(covered, lambda s: F.struct(s.value.alias("asked"), F.get("raw", (s.slot + F.col("word")).cast("int")).alias("found"))))
        compared = evaluate_once(there.join(templates, "id"), pairs.alias("pairs"))
        # Places are given in words of the text, so each further part of a value before them counts.
        before = F.array_join(F.slice("raw", 1, F.greatest("word", F.lit(0))), " ")
        agreed = exact.unionByName(
            compared.where(F.size("pairs") == F.size(F.array_distinct(F.col("pairs.asked"))))
            .withColumn("other_values", F.exists("pairs", lambda p: ~p.asked.eqNullSafe(p.found)))
            .withColumn("word", F.col("word") + F.length(before) - F.length(F.translate(before, JOINT, ""))).select(exact.columns))
    best = agreed.groupBy("id", "item").agg(F.max(F.struct("matched", F.negative("word").alias("before"), "other_values")).alias("best"))
    return best.select(F.col("id").alias(id_column), F.col("item").alias(item_id), F.negative("best.before").alias("word"), "best.matched", "best.other_values")


def remove_leaks(docs: DataFrame, leaks: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` without those that hold a benchmark item; documents without an id stay."""
    return docs.join(leaks.select(id_column).distinct(), id_column, "left_anti")
