"""Packing of tokenized documents into sequences of fixed capacity by best-two-fit.

Only lengths decide a packing, so the plan is made from the number of pieces of each length: at
most one count per possible length, whatever the size of the corpus. Each step of the plan says
which lengths share a sequence and how often that combination repeats; pieces then take their
places by their rank among the pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtrail.llm import textblocks as tb
from airtrail.llm.pieces import BYTE_LEVEL, piece_table, tokenizer_path
from airtrail.session import shared_root

CAPACITY = 1024
END_ID = 2


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Combinations of lengths that fill a sequence, each with the number of its repeats.

    `counts[n]` is the number of pieces of length n. A sequence takes the longest piece left and
    then, again and again, the longest that still fits. If a gap remains, its shortest piece gives
    way to the two free pieces that fill the widened gap best, if they fill it better.
    """
    left = np.array(counts, np.int64)
    plan = []
    while (lengths := np.flatnonzero(left)).size:
        taken: Counter[int] = Counter()
        gap, row = capacity, []
        while (fits := lengths[lengths <= gap]).size:
            best = next((int(n) for n in fits[::-1] if left[n] > taken[n]), None)
            if best is None:
                break
            row.append(best)
            taken[best] += 1
            gap -= best
        if gap and len(row) > 1:
            room, least = gap + row[-1], row[-1]
            taken[least] -= 1
            free = lengths[(left[lengths] > [taken[n] for n in lengths.tolist()]) & (lengths < room)]
            at = np.searchsorted(free, room - free, "right") - 1
            two = (at >= 0) & ((free != free[at]) | (left[free] > [taken[n] + 1 for n in free.tolist()]))
            sums = np.where(two, free + free[at], 0)
            k = int(sums.argmax()) if sums.size else 0
            row[-1:] = [int(free[k]), int(free[at[k]])] if sums.size and sums[k] > least else [least]
            taken = Counter(row)
        repeats = min(int(left[n]) // k for n, k in taken.items() if k)
        for n, k in taken.items():
            left[n] -= repeats * k
        plan.append((repeats, row))
    return plan


def cut_pieces(docs: DataFrame, path: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most `capacity` ids per document, the first taking what whole pieces leave over.

    Each piece has its rank among the task's pieces of its length; `task` names the task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, task = piece_table(path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in tb.blocks(batches):
            ids, before = table.text_ids(batch["text"])
            ids = np.insert(ids.astype("<u4"), before[1:], end_id)
            before = before + np.arange(len(before))
            sizes = np.diff(before)
            pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            piece = tb.ragged(np.zeros(len(sizes), np.int64), pieces)
            first = sizes - (pieces - 1) * capacity
            start = np.where(piece > 0, first[doc] + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, first[doc])
            raw, at = memoryview(ids).cast("B"), before[doc] + start
            crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
            order = np.argsort(length, kind="stable")
            ranks = np.empty(len(length), np.int64)
            ranks[order] = np.arange(len(order)) - np.searchsorted(length[order], length[order])
            ranks += seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            columns = [batch["doc_id"].take(pa.array(doc)), piece, start, length, crc, np.full(len(doc), task), ranks]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"]
            yield pa.RecordBatch.from_arrays([pa.array(c).cast(t) for c, t in zip(columns, types)], names=names)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long")


def pack_documents(docs: DataFrame, path: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Place every document's ids, closed by `end_id`, into sequences of at most `capacity` ids.

    Returns a row per piece: doc_id, piece, start (ids of the document before it), length,
    ids_crc32, sequence_id and offset. Null counts as the empty text, which is just the end id.
    The rows of pieces, some forty bytes each, are written once to the shared checkpoint folder.
    """
    shared_root(docs.sparkSession)
    pieces = cut_pieces(docs, path or tokenizer_path(BYTE_LEVEL), capacity, end_id).checkpoint()
    by_task = pieces.groupBy("length", "task").count()
    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    by_task = by_task.select("length", "task", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per possible length
        counts[row["length"]] = row["count"]

    # Ranks of each length are served by the plan's steps in order: from this rank on, this sequence and offset.
    places: list[tuple[int, int, int, int]] = []
    served, sequence = [0] * (capacity + 1), 0
    for repeats, row in plan_sequences(counts, capacity):
        offset = 0
        for n in row:
            places.append((n, served[n], sequence, offset))
            served[n] += repeats
            offset += n
        sequence += repeats
    lengths, ranks, sequences, offsets = (np.array(x, np.int64) for x in zip(*sorted(places))) if places else [np.zeros(0, np.int64)] * 4
    begins = np.searchsorted(lengths, np.arange(capacity + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "rank"))
            order = np.argsort(length, kind="stable")
            at = np.empty(len(length), np.int64)
            edges = np.searchsorted(length[order], np.arange(capacity + 2))
            for n in np.flatnonzero(np.diff(edges)):
                own = order[edges[n] : edges[n + 1]]
                at[own] = begins[n] + np.searchsorted(ranks[begins[n] : begins[n + 1]], rank[own], "right") - 1
            found = [pa.array(sequences[at] + rank - ranks[at]), pa.array(offsets[at])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *found], names=[*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = pieces.join(by_task, ["length", "task"]).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("earlier")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
