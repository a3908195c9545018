"""Exact removal of word windows that an earlier document holds too, by super-k-mers.

A window is a number of consecutive words. Its minimiser is the smallest hash among its shorter runs, so
equal windows have the same one, and consecutive windows mostly share it. Such a stretch of windows
travels as one string to the bucket of its minimiser, where sorting shows which windows are equal.

Only stretches that can hold a repeated window travel. Windows that a smaller document of the same block
of texts holds are settled there, and a minimiser that occurs in one document needs no bucket. Where very
many stretches share one, as a common line has in different surroundings, their windows are dealt
one by one under 128-bit names instead, so no bucket grows with the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrail.llm import textblocks as tb
from airtrail.llm.documents import distinct_documents
from airtrail.llm.stored import stored

WINDOW = 50
RUN = 8  # words whose hash may become a minimiser
BLOCK = 1 << 20
BUCKET_BYTES = 1 << 20  # of the strings in one bucket
COMMON = 2048  # stretches with one minimiser from which on windows are dealt one by one
_OTHER = np.uint64(0xD6E8FEB86659FD93)


class Words:
    """The words of a block of texts, by number: `names`, bytes from `starts` to `ends`, `before` each text."""

    def __init__(self, texts: pa.Array):
        self.data, offsets = tb.utf8(texts)
        self.starts, self.ends, self.before = tb.words(self.data, offsets)
        self.names = tb.range_hashes(tb.running_hash(tb.BYTE_CODES[self.data]), self.starts, self.ends)

    def joined(self) -> tuple[bytes, np.ndarray]:
        """All words with one space after each, and where each begins there (and the last ends)."""
        sizes = self.ends - self.starts
        begins = np.concatenate([[0], np.cumsum(sizes + 1)])
        text = np.full(begins[-1], 0x20, np.uint8)
        text[tb.ragged(begins[:-1], sizes)] = self.data[tb.ragged(self.starts, sizes)]
        return text.tobytes(), begins


def least_in_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For each item the least value of its group."""
    order = np.lexsort((values, groups))
    new = np.ones(len(order), bool)
    new[1:] = groups[order[1:]] != groups[order[:-1]]
    out = np.empty_like(values)
    out[order] = values[order[np.flatnonzero(new)]][np.cumsum(new) - 1]
    return out


def stretches(doc: np.ndarray, at: np.ndarray, same: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First and last item of each run of consecutive windows in one document, with equal `same` if given."""
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1)
    if same is not None:
        new[1:-1] |= same[1:] != same[:-1]
    edges = np.flatnonzero(new)
    return edges[:-1], edges[1:] - 1


def cut_windows(docs: DataFrame, length: int) -> DataFrame:
    """Stretches (doc_id, from, to, minimiser) of word windows; those already settled have no minimiser."""
    run = min(RUN, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.blocks(batches, size=BLOCK):
            words, ids = Words(batch["text"]), batch["doc_id"].to_numpy()
            owner = tb.owners(words.before)
            window = np.arange(max(len(owner) - length + 1, 0))
            running = tb.running_hash(words.names)
            least, covered = tb.range_hashes(running, *(np.arange(max(len(owner) - run + 1, 0)) + k for k in (0, run))), 1
            while covered < length - run + 1:
                step = min(covered, length - run + 1 - covered)
                least, covered = np.minimum(least[:-step], least[step:]), covered + step
            window = window[owner[window] == owner[window + length - 1]]
            doc, at = owner[window], window - words.before[owner[window]]
            gone = least_in_group(ids[doc], tb.range_hashes(running, window, window + length)) < ids[doc]
            for part in (gone, ~gone):
                own, place, marks = doc[part], at[part], least[window[part]].view(np.int64)
                first, last = stretches(own, place, None if part is gone else marks)
                minimiser = pa.nulls(len(first), pa.int64()) if part is gone else pa.array(marks[first])
                yield pa.RecordBatch.from_arrays([pa.array(ids[own[first]]), pa.array(place[first]), pa.array(place[last] + length), minimiser], names=["doc_id", "from", "to", "minimiser"])

    return docs.mapInArrow(cut, "doc_id long, from long, to long, minimiser long")


def deal(docs: DataFrame, open_: DataFrame, length: int) -> DataFrame:
    """The words of stretches (doc_id, from, to, minimiser, common), or the two names of each window of common ones."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.blocks(batches, size=BLOCK):
            words, ids = Words(batch["text"]), batch["doc_id"].to_numpy()
            which, found = pc.list_parent_indices(batch["spans"]).to_numpy(), batch["spans"].flatten()
            first, last, minimiser = (found.field(c).to_numpy() for c in ("from", "to", "minimiser"))
            common = found.field("common").to_numpy(zero_copy_only=False)
            text, begins = words.joined()
            base = words.before[which]
            rare = np.flatnonzero(~common)
            strings = [text[a : b - 1] for a, b in zip(begins[(base + first)[rare]].tolist(), begins[(base + last)[rare]].tolist())]
            counts = (last - first - length + 1)[common]
            at, doc = tb.ragged(first[common], counts), np.repeat(which[common], counts)
            place = at + words.before[doc]
            names = [tb.range_hashes(tb.running_hash(x), place, place + length).view(np.int64) for x in (words.names, tb.mix(words.names * _OTHER))]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[np.concatenate([which[rare], doc])]),
                    pa.array(np.concatenate([first[rare], at])),
                    pa.array(np.concatenate([minimiser[rare], names[0]])),
                    pa.array(np.concatenate([np.zeros(len(rare), np.int64), names[1]])),
                    pa.concat_arrays([pa.array(strings, pa.binary()).cast(pa.string()), pa.nulls(len(at), pa.string())]),
                ],
                names=["doc_id", "from", "name", "more", "words"],
            )

    spans = open_.groupBy("doc_id").agg(F.collect_list(F.struct("from", "to", "minimiser", "common")).alias("spans"))
    return docs.join(spans, "doc_id").mapInArrow(read, "doc_id long, from long, name long, more long, words string")


def equal_windows(words: np.ndarray, length: int) -> np.ndarray:
    """A number for the `length` words from each place on, the same for equal ones only.

    `words` are numbers of words. Sorting pairs of neighbours doubles the length that is compared.
    """
    ranks, covered = words.astype(np.int64), 1
    while covered < length and len(ranks):
        step = min(covered, length - covered)
        pairs = ranks[:-step] << 32 | ranks[step:]
        ranks, covered = np.unique(pairs, return_inverse=True)[1], covered + step
    return ranks


def settle(stretches_: pa.Table, length: int) -> pa.Table:
    """Spans (doc_id, from, to) of windows in a bucket that a smaller document holds too."""
    lists = pc.split_pattern(stretches_["words"].combine_chunks(), " ")
    numbers = lists.flatten().dictionary_encode().indices.to_numpy()
    sizes = pc.list_value_length(lists).to_numpy()
    counts = sizes - length + 1
    which = np.repeat(np.arange(len(sizes)), counts)
    inside = tb.ragged(np.zeros(len(sizes), np.int64), counts)
    doc, at = stretches_["doc_id"].to_numpy()[which], stretches_["from"].to_numpy()[which] + inside
    windows = equal_windows(numbers, length)[(np.cumsum(sizes) - sizes)[which] + inside]
    gone = np.flatnonzero(least_in_group(doc, windows) < doc)
    gone = gone[np.lexsort((at[gone], doc[gone]))]
    first, last = stretches(doc[gone], at[gone])
    return pa.table({"doc_id": doc[gone][first], "from": at[gone][first], "to": at[gone][last] + length})


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """Spans (doc_id, from, to) of words in windows that a smaller document holds too; spans may overlap."""
    cut = stored(cut_windows(docs, length), "windows")
    shared = cut.where("minimiser is not null").groupBy("minimiser").agg(F.count("*").alias("n"), F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
    shared = shared.where("a <> b").select("minimiser", (F.col("n") > COMMON).alias("common"))
    dealt = stored(deal(docs, cut.join(shared, "minimiser"), length), "stretches")
    rare = dealt.where("words is not null")
    buckets = 1 + (rare.agg(F.sum(F.octet_length("words"))).first()[0] or 0) // BUCKET_BYTES
    rare = rare.groupBy(F.pmod("name", F.lit(buckets)).alias("bucket")).applyInArrow(lambda rows: settle(rows, length), "doc_id long, from long, to long")
    single = dealt.where("words is null")
    least = single.groupBy("name", "more").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a <> b").drop("b")
    single = single.join(least, ["name", "more"]).where("doc_id > a").select("doc_id", "from", (F.col("from") + length).alias("to"))
    return cut.where("minimiser is null").drop("minimiser").union(rare).union(single)


def remove_repeated_words(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """Cut from every text the words covered by `length` consecutive words of a smaller document.

    Returns doc_id, n_words, n_removed and `kept`, the remaining words joined by one space. Words are
    what stands between spaces, tabs and line breaks, compared as they are. Windows are judged on the
    input and never cross documents; a window that only one document repeats stays. Null counts as the
    empty text. Repeated rows and null ids are handled as in `distinct_documents`.
    """
    docs = distinct_documents(docs.select("doc_id", "text"))
    spans = repeated_windows(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.blocks(batches, size=BLOCK):
            words = Words(batch["text"])
            which, found = pc.list_parent_indices(batch["spans"]).to_numpy(), batch["spans"].flatten()
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, found.field("from").to_numpy() + words.before[which], 1)
            np.add.at(change, found.field("to").to_numpy() + words.before[which], -1)
            gone = np.cumsum(change[:-1]) > 0
            text, begins = words.joined()
            raw = np.frombuffer(text, np.uint8)[np.repeat(~gone, np.diff(begins))].tobytes()
            edges = np.concatenate([[0], np.cumsum(np.where(gone, 0, np.diff(begins)))])[words.before].tolist()
            kept = [raw[a : max(a, b - 1)] for a, b in zip(edges[:-1], edges[1:])]
            columns = [pa.array(np.diff(words.before)), pa.array(tb.group_sums(gone, words.before)), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "n_words", "n_removed", "kept"])

    return docs.join(spans, "doc_id", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
