"""Benchmark decontamination by winnowing, with built-in Spark functions only.

A window is 13 consecutive words of a benchmark item, or all words of a shorter item. Its
fingerprint is the smallest hash among its grams of 5 words, so a document that holds the window
has the same fingerprint at that place: no shared window is missed. The fingerprints of all items
are folded into a bit table of fixed size that every document is read against. Places that pass
join the benchmark on fingerprint and words, and the hits extend over every word that they cover.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrail.llm.documents import distinct_documents

WINDOW = 13
GRAM = 5
TABLE_WORDS = 1 << 14
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Digits, a-z (A-Z lower-cased) and all characters beyond ASCII form words."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def _gram(words: Column, at: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(words, at + k) for k in range(size)])


def fingerprint(words: Column, grams: Column, at: Column, length: int) -> Column:
    """Smallest gram hash of the window of `length` words at a place."""
    if length < GRAM:
        return _gram(words, at, length)
    marks = [F.get(grams, at + k) for k in range(length - GRAM + 1)]
    return F.least(*marks) if len(marks) > 1 else marks[0]


def _places(words: Column, length: int) -> Column:
    """0, 1, ... for every window of the words; none if they are too few."""
    last = F.size(words) - length
    return F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))


def _windows(words: Column, lengths: list[int], passes: Callable[[Column], Column] | None = None) -> Column:
    """Windows (fingerprint, window, at, length) of the given lengths whose fingerprint passes."""

    def of_length(grams: Column, length: int) -> Column:
        marks = F.transform(_places(words, length), lambda at: F.struct(at.alias("at"), fingerprint(words, grams, at, length).alias("mark")))
        marks = marks if passes is None else F.filter(marks, lambda m: passes(m["mark"]))
        return F.transform(
            marks,
            lambda m: F.struct(
                m["mark"].alias("mark"), F.concat_ws(" ", F.slice(words, m["at"] + 1, length)).alias("window"), m["at"].alias("at"), F.lit(length).alias("length")
            ),
        )

    grams = F.transform(_places(words, GRAM), lambda at: _gram(words, at, GRAM))
    return let(grams, lambda g: F.concat(*[of_length(g, n) for n in lengths]))


def bit_table(marks: DataFrame) -> Column:
    """A constant array of 2**14 numbers, whatever the data's size, whose bits tell which fingerprints occur."""
    slot = F.pmod(F.shiftright("mark", 6), F.lit(TABLE_WORDS))
    bits = marks.select(slot.alias("slot"), F.expr("shiftleft(1L, cast(pmod(mark, 64) as int))").alias("bit"))
    bits = bits.groupBy("slot").agg(F.bit_or("bit").alias("bits"))
    table = np.zeros(TABLE_WORDS, np.int64)
    for row in bits.collect():
        table[row["slot"]] = row["bits"]
    return F.lit(table)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which words of every document lie in a window of a benchmark item.

    `docs` has doc_id and text, `benchmark` has item_id and text. Returns doc_id, n_words, n_hit
    (words inside an occurring window), items (ids of items with an occurring window, sorted as
    strings) and contaminated: some word is hit, and at least one in twenty. Null and empty texts
    have no words; an item without words never occurs. Repeated rows and null ids are
    handled as in `distinct_documents`.
    """
    docs = distinct_documents(docs.select("doc_id", "text"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.inline(F.array(F.struct(words_of(F.col("text")).alias("words")))))
    items = items.where(F.size("words") > 0)
    short = [r[0] for r in items.where(F.size("words") < WINDOW).select(F.size("words")).distinct().collect()]
    lengths = [WINDOW, *sorted(short)]
    per_item = F.concat(*[F.when(F.size("words") == n, _windows(F.col("words"), [n])).otherwise(F.array()) for n in sorted(short)]) if short else None
    whole = _windows(F.col("words"), [WINDOW])
    windows = items.select("item_id", F.inline(F.concat(whole, per_item) if short else whole))
    known = windows.groupBy("mark", "window", "length").agg(F.collect_set("item_id").alias("items"))

    table = bit_table(windows.select("mark"))

    def read(words: Column) -> Column:
        passes = lambda mark: F.getbit(F.get(table, F.pmod(F.shiftright(mark, 6), F.lit(TABLE_WORDS)).cast("int")), F.pmod(mark, F.lit(64)).cast("int")) == 1
        return F.struct(F.size(words).cast("long").alias("n_words"), _windows(words, lengths, passes).alias("found"))

    places = docs.select("doc_id", F.inline(F.transform(F.array(words_of(F.col("text"))), read)))
    places = places.select("doc_id", "n_words", F.inline_outer("found"))
    # Documents without a place keep one row; their own id spreads them over the join's tasks.
    places = places.withColumn("mark", F.coalesce("mark", "doc_id"))
    hits = places.join(known, ["mark", "window", "length"], "left")
    spans = F.collect_list(F.when(F.col("items").isNotNull(), F.struct("at", (F.col("at") + F.col("length")).alias("end"))))
    found = hits.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), spans.alias("spans"), F.collect_set("items").alias("items"))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    grow = lambda done, s: F.struct(F.greatest(done["end"], s["end"]).alias("end"), (done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(done["end"], s["at"]))).alias("n"))
    n_hit = F.aggregate(F.sort_array("spans"), start, grow, lambda done: done["n"]).cast("long")
    found = found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.sort_array(F.array_distinct(F.flatten("items"))).alias("items"))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
