"""Importance resampling: draw the documents whose words look most like those of a target corpus.

Runs of words are counted in hashed buckets, once in the raw corpus and once in the target. A bucket
that is more frequent in the target has a positive gain, a document's weight is its mean gain, and
noise of its own makes a draw by weight out of taking the highest scores.

Line breaks separate words, so the corpus is counted by lines: equal lines meet first, the runs within
each distinct line are counted once and multiplied by its occurrences, and the runs that span lines are
added from the documents. Everything is made of built-in Spark functions.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtrail.llm.decontamination import let, words_of
from airtrail.llm.documents import distinct_documents
from airtrail.llm.stored import stored

BUCKETS = 10_000


def _runs(words: Column, size: int, keep=None) -> Column:
    """All runs of `size` consecutive words, joined by a space; `keep` tells by its place which to take."""
    if size == 1:
        return words
    last = F.size(words) - size
    places = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    places = places if keep is None else F.filter(places, keep)
    return F.transform(places, lambda at: F.concat_ws(" ", F.slice(words, at + 1, size)))


def _bucket(run: Column, buckets: int) -> Column:
    return (F.crc32(run) % buckets).cast("int")


def _runs_across_lines(text: Column, longest: int) -> Column:
    """The runs of 2 to `longest` words whose first and last word stand in different lines."""
    lines = F.transform(F.split(text, "\n"), lambda line, k: F.struct(words_of(line).alias("words"), k.alias("k")))

    def across(lines: Column) -> Column:
        words = F.flatten(lines["words"])
        owner = F.flatten(F.transform(lines, lambda line: F.array_repeat(line["k"], F.size(line["words"]))))
        both = F.struct(words.alias("words"), owner.alias("owner"))
        spans = lambda b, n: _runs(b["words"], n, lambda at: F.get(b["owner"], at) != F.get(b["owner"], at + n - 1))
        return let(both, lambda b: F.concat(*[spans(b, n) for n in range(2, longest + 1)]))

    return let(lines, across)


def count_runs(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """Rows (bucket, n): the runs of 1 to `longest` words of all texts in each bucket that has any."""
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).where("line <> ''").groupBy("line").agg(F.count("*").alias("times"))
    within = let(words_of(F.col("line")), lambda words: F.concat(*[_runs(words, n) for n in range(1, longest + 1)]))
    found = lines.select(F.explode(within).alias("run"), "times")
    if longest > 1:
        found = found.union(texts.where("text is not null").select(F.explode(_runs_across_lines(F.col("text"), longest)), F.lit(1)))
    return found.groupBy(_bucket(F.col("run"), buckets).alias("bucket")).agg(F.sum("times").alias("n"))


def bucket_gains(raw: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down.

    Only one number for each bucket reaches the driver, however large the corpora are.
    """
    held = np.zeros((2, buckets))
    for row, texts in zip(held, (raw, target)):
        for found in count_runs(texts, longest, buckets).collect():
            row[found["bucket"]] = found["n"]
    (s, t), (all_s, all_t) = held, held.sum(axis=1)
    ratio = (t + 1) * (all_s + buckets) / ((s + 1) * (all_t + buckets))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio.tolist()], np.int64)


def _floor_of(total: Column, parts: Column) -> Column:
    return ((total - F.pmod(total, parts)) / parts).cast("long")


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int = 1, seed: int = 2024) -> DataFrame:
    """Rows (doc_id, n_words, n_features, weight, score) of documents that have different ids.

    The noise in a score comes from a hash of seed and doc_id, so each document's is its own.
    """
    table = F.lit(gains)
    gain = lambda run: F.get(table, _bucket(run, len(gains)))

    def read(words: Column) -> Column:
        runs = [_runs(words, n) for n in range(1, longest + 1)]
        total = reduce(lambda done, own: F.aggregate(own, done, lambda total, run: total + gain(run)), runs, F.lit(0).cast("long"))
        count = reduce(lambda a, b: a + b, [F.greatest(F.size(words) - n, F.lit(0)) for n in range(longest)])
        return F.struct(F.size(words).cast("long").alias("n_words"), count.cast("long").alias("n_features"), total.alias("total"))

    found = docs.select("doc_id", F.inline(F.array(let(words_of(F.col("text")), read))))
    weight = F.when(F.col("n_features") > 0, _floor_of(F.col("total"), F.greatest("n_features", F.lit(1)))).otherwise(0)
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(chance)))
    return found.select("doc_id", "n_words", "n_features", weight.cast("long").alias("weight")).withColumn("score", (F.col("weight") + noise).cast("long"))


def draw(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Add `rank` (1, 2, ...) to the given share of the documents with enough words, highest scores first.

    Scores are whole numbers within narrow bounds. Documents are counted for each of them, so the
    rank of any document is the count above its score plus its place among equals, and no task
    sorts more than the documents of one score.
    """
    scored = stored(scored, "scored-documents")
    fit = scored.where(F.col("n_words") >= least_words)
    counts = fit.groupBy("score").count()
    above = F.coalesce(F.sum("count").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = percent * fit.count() // 100
    reached = counts.select("score", above.alias("above")).where(F.col("above") < wanted)
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    drawn = fit.join(reached, "score").withColumn("rank", F.col("above") + place).where(F.col("rank") <= wanted)
    return scored.join(drawn.select("doc_id", F.col("rank").cast("long").alias("rank")), "doc_id", "left")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Draw `percent` in a hundred of the documents, those most like the texts of `target` first.

    `docs` has doc_id and text, `target` has text. Returns every document's doc_id, n_words,
    n_features (runs of 1 to `longest` words, repeats counted), weight, score and rank; documents that
    aren't drawn have a null rank. Texts without words, null ones among them, weigh 0, and those with
    fewer than `least_words` words can't be drawn. Equal scores go to the smaller doc_id. Repeated rows
    and null ids are handled as in `distinct_documents`.
    """
    docs = distinct_documents(docs.select("doc_id", "text"))
    gains = bucket_gains(docs.select("text"), target.select("text"), longest, buckets)
    return draw(score_documents(docs, gains, longest, seed), percent, least_words)
