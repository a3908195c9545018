"""Exact removal of long repeated passages between documents, with suffix arrays.

A passage goes from a document if another document with a smaller id holds it too. Every window
of `length` bytes is dealt by its smallest hashed gram, so equal windows meet in one bucket
wherever they stand; consecutive windows with the same gram form one snippet. At first only the names of
snippets are dealt: one whose gram no other document holds is done, and equal snippets are settled.
The few others, where texts agree in part, are dealt again with their bytes, and a suffix array
over a bucket's bytes shows which windows are equal. Where very many of them have one gram, as a common
line has in different surroundings, each window is dealt by its own name instead, without bytes.

Equal snippets of one task meet before the shuffle, so a passage that very many documents share
reaches its bucket once per task. The number of buckets grows with the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrail.llm import textblocks as tb
from airtrail.llm.documents import bound_batches, distinct_documents
from airtrail.llm.packed import pack, unpack
from airtrail.llm.stored import stored
from airtrail.llm.suffixes import shares_prefix, suffix_array, words_at

LENGTH = 50
GRAM = 20
BLOCK = 2 << 20
BUCKET_BYTES = 8 << 20  # text of the documents per bucket
COMMON = 4096  # open snippets from which on the windows of a gram are dealt one by one
_FACTORS = tb.mix(np.arange(1, 9, dtype=np.uint64)) | np.uint64(1)
#: Bits of a gram. The least of many hashes has fewer that vary, and different grams must not meet in large corpora.
GRAM_BITS = 48
#: Packed columns of both deals. Four bytes of a snippet's name, besides its gram, tell it from others.
_NAMED = {"ids": np.int64, "doc": np.uint32, "start": np.uint32, "size": np.uint32, "gram": np.uint64, "name": np.uint32}
_GONE = {"gone_doc": np.uint32, "gone_start": np.uint32, "gone_size": np.uint32}
_OPEN = {"ids": np.int64, "start": np.uint32, "size": np.uint32, "text": np.uint8}
#: Windows of common grams, and runs of them that a smaller document of the same block settles.
_WINDOWS = {"window_ids": np.int64, "window_start": np.uint32, "window_name": np.uint64, "gone_ids": np.int64, "gone_start": np.uint32, "gone_size": np.uint32}


def snippets(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and grams of all snippets of a block."""
    n, width = len(data), length - GRAM + 1
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = words_at(data, GRAM)
    gram = np.zeros(n, np.uint64)
    for k, factor in zip((*range(0, GRAM - 8, 8), GRAM - 8), _FACTORS):
        gram += words[k : n + k] * factor
    least, covered = gram >> np.uint64(64 - GRAM_BITS), 1
    while covered < width:
        step = min(covered, width - covered)
        least, covered = np.minimum(least[:-step], least[step:]), covered + step
    least = least[: n - length + 1]
    inside = np.ones(len(least) + 1, bool)  # windows that lie in one text
    for k in range(1, length):
        cross = offsets[1:-1] - k
        inside[cross[(cross >= 0) & (cross < len(least))]] = False
    inside[-1] = False
    opens, closes = inside[:-1].copy(), inside[:-1].copy()
    same = least[1:] == least[:-1]
    texts = np.zeros(n + 1, bool)
    texts[offsets] = True
    same &= ~texts[1 : len(least)]
    opens[1:] &= ~(same & inside[:-2])
    closes[:-1] &= ~(same & inside[1:-1])
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + length, least[starts] * _FACTORS[-1] & np.uint64((1 << GRAM_BITS) - 1)


def least_of_groups(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For each item the least value of its group."""
    order = np.argsort(groups, kind="stable")
    if not len(order):
        return values
    heads = np.flatnonzero(np.concatenate([[True], np.diff(groups[order]) != 0]))
    least = np.minimum.reduceat(values[order], heads)
    out = np.empty_like(values)
    out[order] = np.repeat(least, np.diff(np.append(heads, len(order))))
    return out


def _batch(rows: list[list], kinds: dict[str, type]) -> pa.RecordBatch:
    """Packed rows (bucket, arrays...) as a batch."""
    columns = list(zip(*([k, *map(pack, own, kinds.values())] for k, *own in rows))) or [[]] * (len(kinds) + 1)
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], names=["bucket", *kinds])


def _schema(kinds: dict[str, type]) -> str:
    return "bucket int, " + ", ".join(f"{c} binary" for c in kinds)


def _by_bucket(batches: Iterator[pa.RecordBatch], kinds: dict[str, type]) -> Iterator[dict[str, list[np.ndarray]]]:
    """The unpacked arrays of each bucket, from rows sorted by bucket."""
    rows = (batch.slice(k, 1).to_pylist()[0] for batch in batches for k in range(batch.num_rows))
    for _, own in groupby(rows, key=lambda row: row["bucket"]):
        own = list(own)
        yield {c: [unpack(row[c], t) for row in own] for c, t in kinds.items()}


def _cuts(grams: np.ndarray, buckets: int, bits: int = GRAM_BITS) -> np.ndarray:
    """Where each bucket begins among sorted grams or names of so many bits."""
    return np.searchsorted((grams.astype(np.uint64) >> np.uint64(bits - 32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))


def deal_names(docs: DataFrame, buckets: int, length: int) -> DataFrame:
    """Snippets by bucket, without their bytes, and those that a smaller document of the same block settles."""
    kinds = _NAMED | _GONE

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.blocks(batches, size=BLOCK):
            data, offsets = tb.utf8(batch["text"])
            ids = batch["doc_id"].to_numpy()
            starts, ends, grams = snippets(data, offsets, length)
            doc = np.searchsorted(offsets, starts, "right") - 1
            names = tb.range_hashes(tb.running_hash(tb.BYTE_CODES[data]), starts, ends)
            gone = least_of_groups(ids[doc], names.view(np.int64)) < ids[doc]
            place, size = (starts - offsets[doc]), ends - starts
            order = np.flatnonzero(~gone)
            order = order[np.argsort(grams[order], kind="stable")]
            edges, gone, rows = _cuts(grams[order], buckets), np.flatnonzero(gone), []
            for k in range(buckets):
                own, lost = order[edges[k] : edges[k + 1]], gone[k::buckets]
                if len(own) or len(lost):
                    used, at = np.unique(np.concatenate([doc[own], doc[lost]]), return_inverse=True)
                    named = [at[: len(own)], place[own], size[own], np.diff(grams[own], prepend=np.uint64(0)), names[own] >> np.uint64(32)]
                    rows.append([k, ids[used], *named, at[len(own) :], place[lost], size[lost]])
            yield _batch(rows, kinds)

    return docs.mapInArrow(cut, _schema(kinds))


def settle_names(read: dict[str, list[np.ndarray]]) -> list[np.ndarray]:
    """Snippets of a bucket that a smaller document holds too (gram -1), and those that only bytes can settle.

    Columns: document, start, end, gram.
    """
    doc, lost = (np.concatenate([i[d] for i, d in zip(read["ids"], read[c])]) for c in ("doc", "gone_doc"))
    place, size, lost_place, lost_size = (np.concatenate(read[c]).astype(np.int64) for c in ("start", "size", "gone_start", "gone_size"))
    gram = np.concatenate([np.cumsum(g, dtype=np.uint64) for g in read["gram"]]).astype(np.int64)
    name = np.concatenate(read["name"])
    shared = np.flatnonzero(_mixed(doc, gram))
    doc, place, size, gram, name = (x[shared] for x in (doc, place, size, gram, name))
    name = (tb.mix(gram.view(np.uint64)) + name * _FACTORS[0]).view(np.int64)
    gone = least_of_groups(doc, name) < doc
    left = np.flatnonzero(~gone)
    left = left[_mixed(name[left], gram[left])]
    docs = np.concatenate([lost, doc[gone], doc[left]])
    begins = np.concatenate([lost_place, place[gone], place[left]])
    sizes = np.concatenate([lost_size, size[gone], size[left]])
    return [docs, begins, begins + sizes, np.concatenate([np.full(len(docs) - len(left), -1), gram[left]])]


def _mixed(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For each item, whether its group holds different values."""
    return least_of_groups(values, groups) != -least_of_groups(-values, groups)


def deal_open(docs: DataFrame, open_: DataFrame, buckets: int, length: int) -> DataFrame:
    """The snippets (doc_id, from, to, gram) of `open_` by bucket, with their bytes; of common grams, the names of windows."""
    kinds = _OPEN | _WINDOWS
    common = open_.groupBy("gram").count().where(F.col("count") > COMMON).select("gram", F.lit(True).alias("common"))
    common = stored(common, "common-grams")  # few rows of known size, so that snippets needn't meet by gram
    open_ = open_.join(common, "gram", "left").withColumn("common", F.coalesce("common", F.lit(False)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.blocks(batches, size=BLOCK):
            data, offsets = tb.utf8(batch["text"])
            which, found = pc.list_parent_indices(batch["spans"]).to_numpy(), batch["spans"].flatten()
            begins, ends, grams = (found.field(c).to_numpy() for c in ("from", "to", "gram"))
            common, ids, rows = found.field("common").to_numpy(zero_copy_only=False), batch["doc_id"].to_numpy(), []
            order = np.flatnonzero(~common)
            order = order[np.argsort(grams[order], kind="stable")]
            edges = _cuts(grams[order], buckets)

            counts = (ends - begins - length + 1)[common]
            at, doc = tb.ragged(begins[common], counts), np.repeat(which[common], counts)
            names = np.zeros(0, np.uint64)
            if len(at):
                names = tb.range_hashes(tb.running_hash(tb.BYTE_CODES[data]), at + offsets[doc], at + offsets[doc] + length)
            gone = least_of_groups(ids[doc], names.view(np.int64)) < ids[doc]
            lost_doc, lost_at, lost_size = _runs(doc[gone], at[gone], length)
            windows = np.flatnonzero(~gone)
            windows = windows[np.argsort(names[windows], kind="stable")]
            window_edges = _cuts(names[windows], buckets, 64)
            for k in range(buckets):
                own, near, lost = order[edges[k] : edges[k + 1]], windows[window_edges[k] : window_edges[k + 1]], slice(k, None, buckets)
                if len(own) or len(near) or k < len(lost_doc):
                    sizes = ends[own] - begins[own]
                    text = data[tb.ragged(begins[own] + offsets[which[own]], sizes)]
                    named = [ids[doc[near]], at[near], names[near], ids[lost_doc[lost]], lost_at[lost], lost_size[lost]]
                    rows.append([k, ids[which[own]], begins[own], sizes, text, *named])
            yield _batch(rows, kinds)

    return docs.join(_per_document(open_, "from", "to", "gram", "common"), "doc_id").mapInArrow(cut, _schema(kinds))


def _runs(doc: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and size of what windows cover, with consecutive ones joined."""
    first = np.ones(len(at), bool)
    first[1:] = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1)
    heads = np.flatnonzero(first)
    return doc[heads], at[heads], np.diff(np.append(heads, len(at))) + length - 1


def settle_windows(read: dict[str, list[np.ndarray]], length: int) -> list[np.ndarray]:
    """Document, start and end of the windows of common grams that smaller documents hold too."""
    doc, name, lost = (np.concatenate(read[c]) for c in ("window_ids", "window_name", "gone_ids"))
    place, lost_place, lost_size = (np.concatenate(read[c]).astype(np.int64) for c in ("window_start", "gone_start", "gone_size"))
    gone = least_of_groups(doc, name.view(np.int64)) < doc
    order = np.flatnonzero(gone)
    order = order[np.lexsort((place[order], doc[order]))]
    found, begins, sizes = _runs(doc[order], place[order], length)
    begins, sizes = np.concatenate([lost_place, begins]), np.concatenate([lost_size, sizes])
    return [np.concatenate([lost, found]), begins, begins + sizes]


def _per_document(spans: DataFrame, *columns: str) -> DataFrame:
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("spans"))


def settle_bytes(read: dict[str, list[np.ndarray]], length: int) -> list[np.ndarray]:
    """Document, start and end of what smaller documents hold too, from a suffix array over a bucket."""
    doc = np.concatenate(read["ids"])
    place, size = (np.concatenate(read[c]).astype(np.int64) for c in ("start", "size"))
    text = np.append(np.concatenate(read["text"]), np.uint8(0))
    text = text[_closed(np.cumsum(size) - size, size, len(text) - 1)]
    starts = np.cumsum(size + 1) - size - 1
    words = words_at(text, length + 8)
    order = suffix_array(text, length, words)
    owner = np.repeat(np.arange(len(size)), size + 1)
    whole = np.arange(len(text)) - starts[owner] <= size[owner] - length
    group = np.cumsum(~shares_prefix(words, order, length))
    group, order = group[whole[order]], order[whole[order]]
    own = doc[owner[order]]
    repeated = np.zeros(len(text) + 2, bool)
    repeated[order[least_of_groups(own, group) < own] + 1] = True
    first = np.flatnonzero(repeated[1:] & ~repeated[:-1])
    last = np.flatnonzero(repeated[:-1] & ~repeated[1:]) - 1
    begins = place[owner[first]] + first - starts[owner[first]]
    return [doc[owner[first]], begins, begins + last - first + length]


def _closed(starts: np.ndarray, sizes: np.ndarray, zero: int) -> np.ndarray:
    """Positions of every range, each followed by the position `zero`."""
    at = tb.ragged(starts, sizes + 1)
    at[np.cumsum(sizes + 1) - 1] = zero
    return at


def remove_repeats(docs: DataFrame, length: int = LENGTH, as_text: bool = False) -> DataFrame:
    """Cut from every text the bytes covered by a `length`-byte string of a smaller document.

    Returns doc_id, `kept` (the remaining bytes), n_bytes, n_removed and n_spans (maximal removed
    runs). Strings are judged on the input and never cross documents; overlaps count. Null counts
    as the empty text. With `as_text`, `kept` is a string without the characters of which a cut
    left a part only. Repeated rows and null ids are handled as in `distinct_documents`.
    """
    bound_batches(docs.sparkSession)
    docs = distinct_documents(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for read in _by_bucket(batches, _NAMED | _GONE):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in settle_names(read)], names=["doc_id", "from", "to", "gram"])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for read in _by_bucket(batches, _OPEN | _WINDOWS):
            for spans in (settle_windows(read, length), settle_bytes(read, length) if any(map(len, read["ids"])) else None):
                if spans:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in spans], names=["doc_id", "from", "to"])

    dealt = deal_names(docs, buckets, length).repartition("bucket").sortWithinPartitions("bucket")
    found = stored(dealt.mapInArrow(names, "doc_id long, from long, to long, gram long"), "snippets")
    dealt = deal_open(docs, found.where("gram >= 0"), buckets, length).repartition("bucket").sortWithinPartitions("bucket")
    spans = found.where("gram < 0").drop("gram").union(stored(dealt.mapInArrow(suffixes, "doc_id long, from long, to long"), "spans"))
    spans = _per_document(spans, "from", "to")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.blocks(batches):
            data, offsets = tb.utf8(batch["text"])
            lists = batch["spans"]
            pairs, which = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, pairs.field("from").to_numpy() + offsets[which], 1)
            np.add.at(change, pairs.field("to").to_numpy() + offsets[which], -1)
            gone = np.cumsum(change[:-1]) > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            begins = offsets[:-1][np.diff(offsets) > 0]
            opens[begins] = gone[begins]
            kept = np.concatenate([[0], np.cumsum(~gone)])[offsets]
            raw = data[~gone].tobytes()
            left = [raw[a:b] for a, b in zip(kept[:-1].tolist(), kept[1:].tolist())]
            left = pa.array([x.decode(errors="ignore") for x in left], pa.string()) if as_text else pa.array(left, pa.binary())
            counts = [np.diff(offsets), tb.group_sums(gone, offsets), tb.group_sums(opens, offsets)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], left, *(pa.array(c, pa.int64()) for c in counts)], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return docs.join(spans, "doc_id", "left").mapInArrow(cut, f"doc_id long, kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long")
