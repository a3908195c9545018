"""Phrases whose words stand together more often than chance explains, counted exactly per language.

Most runs of words are rare, so counting them all would move far more rows than there are phrases.
Two passes avoid that. The first names every run by 32 bits and deals the names to hash partitions,
each of which merges the counts of all chunks of the corpus into one Misra-Gries summary. A summary has
more counters than its partition's mass divided by the least frequency, so every run that is frequent
enough survives in it. Each chunk gets back the survivors among its own names, and the second pass
counts those runs exactly, as text. Names that collide only let more runs survive.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtrail.llm import textblocks as tb
from airtrail.llm.documents import distinct_documents
from airtrail.llm.packed import pack, unpack
from airtrail.llm.stored import stored

CHUNK_BYTES = 2 << 20
BUCKET_BYTES = 8 << 20  # text per hash partition
_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\v\f\r")] = True
_SEPARATORS = _BREAKS.copy()
_SEPARATORS[list(b" \t")] = True


@dataclass
class Runs:
    """The runs of words of some texts that lie in one piece: names, first words and sizes."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    names: np.ndarray
    at: np.ndarray
    size: np.ndarray


def runs_of(texts: pa.Table, longest: int) -> Runs:
    """All runs of 1 to `longest` words, with A-Z in lower case; runs of different languages have different names."""
    data, offsets = tb.utf8(texts["text"].combine_chunks())
    data = tb.LOWER[data]
    starts, ends, before = tb.words(data, offsets, _SEPARATORS)
    owner = tb.owners(before)
    piece = np.cumsum(_BREAKS[data])[starts] + owner
    lang, edges = tb.utf8(texts["lang"].combine_chunks())
    lang = tb.range_hashes(tb.running_hash(tb.BYTE_CODES[lang]), edges[:-1], edges[1:])[owner]
    running = tb.running_hash(tb.range_hashes(tb.running_hash(tb.BYTE_CODES[data]), starts, ends))
    found = []
    for n in range(1, longest + 1):
        at = np.arange(max(len(starts) - n + 1, 0))
        at = at[piece[at] == piece[at + n - 1]]
        found.append((tb.mix(tb.range_hashes(running, at, at + n) ^ lang[at]), at, np.full(len(at), n, np.int32)))
    return Runs(data, starts, ends, owner, *map(np.concatenate, zip(*found)))


def merged(summary: tuple[np.ndarray, np.ndarray], names: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A Misra-Gries summary with more counts added.

    With more than `capacity` names, all counts drop by that of the first name too many. So no name
    loses more than the mass of all counts divided by capacity + 1, in whatever order they come.
    """
    names, which = np.unique(np.concatenate([summary[0], names]), return_inverse=True)
    counts = np.bincount(which, np.concatenate([summary[1], counts])).astype(np.int64)
    if len(names) > capacity:
        counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
        names, counts = names[counts > 0], counts[counts > 0]
    return names, counts


def places(names: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which names are among the sorted `known` ones, and where those stand there."""
    at = np.searchsorted(known, names)
    found = np.flatnonzero(np.append(known, 0)[at] == names) if len(known) else np.zeros(0, np.int64)
    found = found[at[found] < len(known)]
    return found, at[found]


def survivors(rows: pa.Table, least: int) -> pa.Table:
    """For each chunk, which of its names in a hash partition occur `least` times or more in all chunks."""
    names = [np.cumsum(unpack(x.as_py(), np.uint32), dtype=np.uint32) for x in rows["names"]]
    counts = [unpack(x.as_py(), np.uint32).astype(np.int64) for x in rows["counts"]]
    capacity = sum(int(c.sum()) for c in counts) // least + 1
    summary, together = (np.zeros(0, np.uint32), np.zeros(0, np.int64)), (np.concatenate(names), np.concatenate(counts))
    for k in range(0, len(together[0]), capacity):
        summary = merged(summary, *(x[k : k + capacity] for x in together), capacity)
    known = summary[0]
    exact = np.zeros(len(known), np.int64)
    for own, n in zip(names, counts):
        found, at = places(own, known)
        exact[at] += n[found]
    known = known[exact >= least]
    kept = [own[places(own, known)[0]] for own in names]
    return pa.table({"chunk": rows["chunk"], "names": pa.array([pack(np.diff(x, prepend=np.uint32(0)), np.uint32) for x in kept], pa.binary())})


def deal_names(texts: pa.Table, buckets: int, longest: int) -> pa.Table:
    """The counts of a chunk's 32-bit names, by hash partition."""
    names, counts = np.unique((runs_of(texts, longest).names >> np.uint64(32)).astype(np.uint32), return_counts=True)
    edges = np.searchsorted(names.astype(np.uint64) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(edges))
    own = [slice(edges[k], edges[k + 1]) for k in used]
    packed = ([pack(np.diff(names[s], prepend=np.uint32(0)), np.uint32) for s in own], [pack(counts[s], np.uint32) for s in own])
    chunk = [texts["chunk"][0].as_py()] * len(used)
    return pa.table({"bucket": pa.array(used, pa.int64()), "chunk": pa.array(chunk, pa.int64()), **{c: pa.array(x, pa.binary()) for c, x in zip(("names", "counts"), packed)}})


def count_survivors(texts: pa.Table, kept: pa.Table, longest: int) -> pa.Table:
    """The surviving runs of a chunk as text, with their counts; an empty phrase counts a language's words."""
    runs = runs_of(texts, longest)
    known = np.sort(np.concatenate([np.zeros(0, np.uint32), *(np.cumsum(unpack(x.as_py(), np.uint32), dtype=np.uint32) for x in kept["names"])]))
    found, _ = places((runs.names >> np.uint64(32)).astype(np.uint32), known)
    _, first, counts = np.unique(runs.names[found], return_index=True, return_counts=True)
    at, size = runs.at[found[first]], runs.size[found[first]]
    raw = runs.data.tobytes()
    spans = zip(runs.starts[at].tolist(), runs.ends[at + size - 1].tolist())
    phrases = pa.array([b" ".join(raw[a:b].split()) for a, b in spans], pa.binary())
    words = np.bincount(runs.owner, minlength=texts.num_rows)
    lang = texts["lang"].combine_chunks()
    return pa.table(
        {
            "lang": pa.concat_arrays([lang.take(pa.array(runs.owner[at])), lang]),
            "phrase": pa.concat_arrays([phrases.cast(pa.string()), pa.array([""] * len(lang), pa.string())]),
            "size": np.concatenate([size, np.zeros(len(lang), np.int32)]),
            "n": np.concatenate([counts, words]),
        }
    )


def count_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """Rows (lang, phrase, size, n) for every run of 1 to `longest` words that occurs `least` times or more.

    A row with an empty phrase holds the number of words of its language.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, buckets = 1 + total // CHUNK_BYTES, 1 + total // BUCKET_BYTES
    texts = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"), F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text <> ''")
    dealt = texts.groupBy("chunk").applyInArrow(lambda own: deal_names(own, buckets, longest), "bucket long, chunk long, names binary, counts binary")
    kept = dealt.groupBy("bucket").applyInArrow(lambda rows: survivors(rows, least), "chunk long, names binary")
    found = texts.groupBy("chunk").cogroup(kept.groupBy("chunk")).applyInArrow(lambda own, names: count_survivors(own, names, longest), "lang string, phrase string, size int, n long")
    return found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _part(first: int, size: int):
    """`size` words of the column `phrase` from word `first` on, counted from 1."""
    return F.concat_ws(" ", F.slice(F.split("phrase", " "), first, size))


def _exact(column: str):
    return F.col(column).cast("decimal(19,0)")


def score_phrases(counts: DataFrame, longest: int) -> DataFrame:
    """Rows (lang, phrase, size, a, l, r, score) for the phrases of two words or more in `counts`.

    A phrase scores a million times a * a / (l * r), rounded down, where a is its own count and l and
    r are those of its two parts, cut where that is least. Parts are at least as frequent as the phrase,
    so `counts` holds them all.
    """
    phrases = counts.where("size > 1").withColumnRenamed("n", "a")
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    parts = phrases.select("*", cut).select("*", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        parts = parts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    product = _exact("a") * _exact("a") * F.lit(1_000_000).cast("decimal(7,0)")
    least = parts.withColumn("score", F.call_function("div", product, _exact("l") * _exact("r")))
    least = least.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return least.select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def within_longer(counts: DataFrame, longest: int) -> DataFrame:
    """Rows (lang, phrase, longer): the count of the most frequent longer phrase around each phrase."""
    inner = []
    for size in range(2, longest):
        at = F.explode(F.sequence(F.lit(1), F.col("size") - size + 1)).alias("at")
        inner.append(counts.where(F.col("size") > size).select("*", at).select("lang", _part(F.col("at"), size).alias("phrase"), F.col("n").alias("longer")))
    found = inner[0] if inner else counts.limit(0).select("lang", "phrase", F.col("n").alias("longer"))
    for more in inner[1:]:
        found = found.union(more)
    return found.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))


def mine_collocations(docs: DataFrame, longest: int = 3, least: int = 10, percent: int = 50, top: int = 2000) -> DataFrame:
    """Each language's `top` phrases of 2 to `longest` words: rows (lang, rank, phrase, a, l, r, n, score).

    `docs` has doc_id, text and lang (null: und). Words are what stands between spaces and tabs, and
    phrases don't cross . , ; : ! ? or line breaks. Phrases occur `least` times at least; one inside a
    longer phrase with `percent` in a hundred of its occurrences is left out. n is the number of words
    in the language. Ties go to the more frequent phrase, then to the smaller in byte order. Null and
    empty texts have no words. Repeated rows and null ids are handled as in `distinct_documents`.
    """
    docs = distinct_documents(docs.select("doc_id", "text", "lang"))
    found = stored(count_phrases(docs, longest, least), "phrase-counts")
    counts, words = found.where("size > 0"), found.where("size = 0").select("lang", "n")
    scored = score_phrases(counts, longest).join(within_longer(counts, longest), ["lang", "phrase"], "left")
    scored = scored.where(F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
