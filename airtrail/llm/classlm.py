"""Class-based bigram language model: words have classes, and classes follow each other.

The probability of a text is the product, over its words, of the chance of the word's class after
the previous class and of the word within its class. Exchange clustering assigns the classes. It
starts from few units, the most frequent words and groups of words with the same ending, which
move one after another to the class where the training text becomes most likely. Then every word
of the training text moves to its own best class, judged by all its neighbours. Words outside the
training text have the class of their ending.

Counts and classes cover all words and stay distributed. Only the most frequent words, a fixed
number, are sent to the tasks; the counts and classes of all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtrail.llm import textblocks as tb
from airtrail.llm.stored import stored

TOP_WORDS = 512
ENDINGS = 511
UNITS = TOP_WORDS + ENDINGS + 1
END = UNITS - 1
CLASSES = 32
SWEEPS = 6
SENT_WORDS = 1 << 18
BLOCK = 3 << 20
REST = "array<struct<at: int, word: long, ending: int, before: int, after: int>>"


@dataclass
class Labels:
    """A label for each of some words, sorted by name, and for the ending of every other word."""

    names: np.ndarray
    of_word: np.ndarray
    of_ending: np.ndarray


@dataclass
class ClassModel:
    """Learned probabilities; `words` has the count and class of every word, `top` those sent to the tasks."""

    words: DataFrame | None
    tokens: int
    vocabulary: int
    documents: int
    top: np.ndarray
    top_counts: np.ndarray
    classes: Labels
    transitions: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray


def read_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names and endings of all words of a block, and the number of words before each text."""
    data, offsets = tb.utf8(texts)
    data = tb.LOWER[data]
    starts, ends, before = tb.words(data, offsets)
    names = tb.range_hashes(tb.running_hash(tb.BYTE_CODES[data]), starts, ends).view(np.int64)
    tail = data[ends - 1].astype(np.int64) * 257 + np.where(ends - starts > 1, data[ends - 2], 0)
    return names, TOP_WORDS + tail * 7919 % ENDINGS, before


def find(sorted_names: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each name stands in a sorted array, and whether it does."""
    at = np.minimum(np.searchsorted(sorted_names, names), max(len(sorted_names) - 1, 0))
    return at, sorted_names[at] == names if len(sorted_names) else np.zeros(len(names), bool)


def cluster(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each unit by exchange, from how often each unit follows another.

    The last unit, the end of a text, keeps the last class for itself.
    """
    n = len(pairs)
    of = np.arange(n) % (classes - 1)
    of[-1] = classes - 1
    follows = np.zeros((n, classes))  # unit before class, and class before unit
    precedes = np.zeros((n, classes))
    for c in range(classes):
        follows[:, c], precedes[:, c] = pairs[:, of == c].sum(1), pairs[of == c].sum(0)
    table = np.stack([follows[of == c].sum(0) for c in range(classes)])
    phi = lambda x: x * np.log(np.maximum(x, 1))
    out, into = pairs.sum(1), pairs.sum(0)
    for _ in range(sweeps):
        moved = 0
        for u in np.argsort(-out[:-1], kind="stable"):
            old, own = of[u], pairs[u, u]
            if not out[u] + into[u]:
                continue
            right, left = follows[u].copy(), precedes[u].copy()
            right[old] -= own
            left[old] -= own
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= own
            rows, columns = table.sum(1), table.sum(0)
            a, b = phi(table + right) - phi(table), phi(table + left[:, None]) - phi(table)
            here = np.diag(table)
            gain = a.sum(1) - np.diag(a) + b.sum(0) - np.diag(b) + phi(here + right + left + own) - phi(here)
            gain -= phi(rows + out[u]) - phi(rows) + phi(columns + into[u]) - phi(columns)
            new = int(gain[:-1].argmax())
            table[new] += right
            table[:, new] += left
            table[new, new] += own
            if new != old:
                moved += 1
                of[u] = new
                follows[:, old] -= pairs[:, u]
                follows[:, new] += pairs[:, u]
                precedes[:, old] -= pairs[u]
                precedes[:, new] += pairs[u]
        if not moved:
            break
    return of


def label(texts: pa.Array, labels: Labels) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Labels of a block's words with an end before the first text and after each.

    Also returns the place of each word among them, the words' names, and which have a label of their own.
    """
    names, endings, before = read_words(texts)
    at, known = find(labels.names, names)
    found = labels.of_ending[endings]
    if len(labels.names):
        found = np.where(known, labels.of_word[at], found)
    end = labels.of_ending[END]
    return np.concatenate([[end], np.insert(found, before[1:], end)]), np.arange(1, len(names) + 1) + tb.owners(before), names, known


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs: rows (word, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.blocks(batches, size=BLOCK):
            words, n = np.unique(read_words(batch["text"])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_pairs(docs: DataFrame, units: Labels) -> np.ndarray:
    """How often each unit follows another."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(UNITS * UNITS, np.int64)
        for batch in tb.blocks(batches):
            found = label(batch["text"], units)[0]
            table += np.bincount(found[:-1] * UNITS + found[1:], minlength=UNITS * UNITS)
        at = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(table[at])], names=["pair", "n"])

    found = docs.select("text").mapInArrow(follow, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(UNITS * UNITS)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(UNITS, UNITS)


def move_words(docs: DataFrame, classes: Labels, table: np.ndarray, buckets: int) -> DataFrame:
    """Move every word to the class where the text is most likely: rows (word, n, class).

    `table` holds how often each class follows another. A word is judged by the classes of all words
    before and after it, which are counted per block and summed in buckets of words.
    """
    sides = 2 * CLASSES
    rates = np.log(table + 0.1)
    gains = np.concatenate([rates - np.log(table.sum(0) + 1), rates.T - np.log(table.sum(1) + 1)])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.blocks(batches, size=BLOCK):
            found, at, names, _ = label(batch["text"], classes)
            words, back = np.unique(names, return_inverse=True)
            cells, n = np.unique(np.concatenate([back * sides + found[at - 1], back * sides + CLASSES + found[at + 1]]), return_counts=True)
            edges = np.searchsorted(cells, np.arange(len(words) + 1) * sides).astype(np.int32)
            near = pa.ListArray.from_arrays(pa.array(edges), pa.array(n * sides + cells % sides))
            yield pa.RecordBatch.from_arrays([pa.array((words % buckets).astype(np.int32)), pa.array(words), near], names=["bucket", "word", "near"])

    def move(rows: pa.Table) -> pa.Table:
        words, back = np.unique(rows["word"].to_numpy(), return_inverse=True)
        near = rows["near"].combine_chunks()
        codes = near.flatten().to_numpy()
        cells = np.repeat(back, near.value_lengths().to_numpy()) * sides + codes % sides
        counts = np.bincount(cells, codes // sides, len(words) * sides).reshape(-1, sides)
        best = (counts @ gains)[:, :-1].argmax(1)
        return pa.table({"word": words, "n": counts[:, :CLASSES].sum(1).astype(np.int64), "class": best.astype(np.int32)})

    met = docs.select("text").mapInArrow(meet, "bucket int, word long, near array<long>")
    return met.groupBy("bucket").applyInArrow(move, "word long, n long, class int")


def rest_of(found: np.ndarray, at: np.ndarray, names: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, pa.StructArray]:
    """Which labels are final, and the words whose class must be joined, with the final classes beside them."""
    settled = np.ones(len(found), bool)
    settled[at[~known]] = False
    at = at[~known]
    beside = [pa.array(found[at + i].astype(np.int32), mask=~settled[at + i]) for i in (-1, 1)]
    columns = [pa.array(at.astype(np.int32)), pa.array(names[~known]), pa.array(found[at].astype(np.int32)), *beside]
    return settled, pa.StructArray.from_arrays(columns, ["at", "word", "ending", "before", "after"])


def join_rest(rows: DataFrame, words: DataFrame) -> DataFrame:
    """Counts and classes of the words that were not sent, with the classes before and after.

    Where two such words stand side by side, the second has the pair and the first no class after it.
    """
    rest = rows.select("row", F.inline("rest")).join(words, "word", "left").withColumn("class", F.coalesce("class", "ending"))
    last = F.lag("class").over(Window.partitionBy("row").orderBy("at"))
    return rest.select("row", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("before", last).alias("before"), "class", "after")


def count_transitions(docs: DataFrame, classes: Labels, words: DataFrame) -> np.ndarray:
    """How often each class follows another, with every word in its own class."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.blocks(batches):
            found, *block = label(batch["text"], classes)
            settled, rest = rest_of(found, *block)
            pairs = (found[:-1] * CLASSES + found[1:])[settled[:-1] & settled[1:]]
            lists = [pa.array([np.bincount(pairs, minlength=CLASSES * CLASSES)]), pa.ListArray.from_arrays(pa.array([0, len(rest)], pa.int32()), rest)]
            yield pa.RecordBatch.from_arrays([batch["row"][:1], *lists], names=["row", "pairs", "rest"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "text")
    rows = stored(rows.mapInArrow(read, f"row long, pairs array<long>, rest {REST}"), "transitions")
    table = np.zeros((CLASSES, CLASSES))
    for pair, n in rows.select(F.posexplode("pairs").alias("pair", "n")).groupBy("pair").agg(F.sum("n")).collect():
        table[divmod(pair, CLASSES)] += n
    for before, own, after, n in join_rest(rows, words).groupBy("before", "class", "after").count().collect():
        table[before, own] += n
        if after is not None:
            table[own, after] += n
    return table


def fit_classes(docs: DataFrame, learn: str = "learn") -> ClassModel:
    """Learn from the documents whose boolean column `learn` is true."""
    docs = docs.where(F.col(learn)).select("text")
    documents = docs.count()
    counts = stored(count_words(docs), "word-counts")
    size = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    top = np.sort(counts.orderBy(F.desc("n"), "word").limit(TOP_WORDS).toArrow()["word"].to_numpy())
    pairs = count_pairs(docs, Labels(top, np.arange(len(top)), np.arange(UNITS)))
    of_unit = cluster(pairs)
    table = np.zeros((CLASSES, CLASSES))
    np.add.at(table, (of_unit[:, None], of_unit[None, :]), pairs)

    buckets = 1 + (size[0] >> 15) + (size[1] >> 21)
    words = stored(move_words(docs, Labels(top, of_unit[: len(top)], of_unit), table, buckets), "word-classes")
    sent = words.orderBy(F.desc("n"), "word").limit(SENT_WORDS).toArrow().sort_by("word")
    names, n, own = (sent[c].to_numpy() for c in ("word", "n", "class"))
    classes = Labels(names, own, of_unit)
    table = count_transitions(docs, classes, words)

    class_tokens, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for c, tokens, kinds in words.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        class_tokens[c], class_words[c] = tokens, kinds
    class_tokens[-1], class_words[-1] = documents, documents > 0
    transitions = np.log10((table + 0.1) / (table.sum(1, keepdims=True) + 0.1 * CLASSES))
    return ClassModel(words, int(class_tokens.sum()), int(class_words.sum()), documents, names, n, classes, transitions, class_tokens, class_words)


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Logarithms to base 10 of every text's probability under the model and under single words.

    Returns doc_id, n_tokens (words and one end), n_known (tokens of the training text), base_score
    and score. Counts are smoothed by one half. Null counts as the empty text: just the end.
    """
    total = np.log10(model.tokens + 0.5 * (model.vocabulary + 1))
    steps = model.transitions - np.log10(model.class_tokens + 0.5 * (model.class_words + 1))
    end = np.log10(model.documents + 0.5)
    light = replace(model, words=None)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.blocks(batches):
            found, at, names, known = label(batch["text"], light.classes)
            settled, rest = rest_of(found, at, names, known)
            ends = np.flatnonzero(np.bincount(at, minlength=len(found)) == 0)
            path = tb.group_sums(np.where(settled[:-1] & settled[1:], steps[found[:-1], found[1:]], 0), ends)
            before = ends - np.arange(len(ends))
            counts = light.top_counts[find(light.top, names)[0][known]]
            logs = np.zeros(len(names))
            logs[known] = np.log10(counts + 0.5)
            edges = np.concatenate([[0], np.cumsum(~known)])[before].astype(np.int32)
            columns = [
                batch["row"],
                batch["doc_id"],
                pa.array(np.diff(ends)),
                pa.array(tb.group_sums(known, before) + (light.documents > 0)),
                pa.array(tb.group_sums(logs, before) + end),
                pa.array(path),
                pa.ListArray.from_arrays(pa.array(edges), rest),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "n_tokens", "n_known", "known", "path", "rest"])

    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    schema = f"row long, doc_id long, n_tokens long, n_known long, known double, path double, rest {REST}"
    read_once = stored(texts.mapInArrow(read, schema), "scored")
    step = lambda a, b: F.element_at(F.lit(steps.ravel()), F.col(a) * CLASSES + F.col(b) + 1)
    rest = join_rest(read_once, model.words).groupBy("row").agg(
        F.sum(F.log10(F.col("n") + 0.5)).alias("rest_known"),
        F.sum((F.col("n") > 0).cast("long")).alias("rest_n"),
        F.sum(step("before", "class") + F.coalesce(step("class", "after"), F.lit(0.0))).alias("rest_path"),
    )
    scored = read_once.drop("rest").join(rest, "row", "left").fillna(0, ["rest_known", "rest_n", "rest_path"])
    words = F.col("known") + F.col("rest_known")
    return scored.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.col("rest_n")).alias("n_known"),
        (words - F.col("n_tokens") * float(total)).alias("base_score"),
        (words + F.col("path") + F.col("rest_path")).alias("score"),
    )
