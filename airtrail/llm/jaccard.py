"""Exact Jaccard similarity join on word shingles, by partitions of the shingle universe.

Two sets are similar only if they differ in few shingles, at most a fixed share of their sizes.
Hashing cuts the universe into segments, more of them for larger sets; if two sets differ in at
most d shingles, they agree in one of d + 1 segments, or but for one shingle in one of half as
many. Which segments are indexed whole and which with every one-deletion is allocated per band of
set sizes by cost: rows written against chance agreements to verify. Sets that share an index
entry are compared exactly.

Empty segments agree between any two sets that have them, so their entries would grow with the square of
the documents. Each band has some spare segments: similar sets agree in more of them than one of the two has
empty, and so in one with a shingle. Only the few sets with more empty segments than that index them.

Equal sets are linked by name and only one of them goes on. Links are needed for connectivity
only, so a group of near copies costs one comparison each: every document is first compared with
the document that heads most of its entries. Of the other components in its entries, sketches of two
bits per fine segment tell which it may link with, and those pairs are compared exactly. Where near copies
are so many that most pairs are possible, they are compared as a crowd instead, which gives only the
links that connect it. So the rows grow with the documents, and no linked pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtrail.llm import textblocks as tb
from airtrail.llm.documents import bound_batches, distinct_documents
from airtrail.llm.shingles import shingle_sets
from airtrail.llm.stored import components, stored

#: Cost model: comparing two sets costs as much as writing so many index rows, and a segment of g
#: shingles of w words agrees by chance with about CHANCE * RARITY ** (w * g) others.
COMPARE_COST, CHANCE, RARITY = 5, 20, 0.67
CELL = 2000
COLUMNS = 2048
CROWD = 4  # possible pairs for each document from which on they aren't listed
COMPARED_BYTES = 1 << 21
STRIP = 256  # sets of a crowd that are compared with all others at once


def most_differing(total: int | np.ndarray, percent: int):
    """Shingles in which two sets of `total` shingles together may differ at this similarity."""
    return total * (100 - percent) // (100 + percent)


@cache
def bands(percent: int) -> np.ndarray:
    """Least set size of each band; similar sets lie in the same or in neighbouring bands.

    The first band holds the sets that are so small that only an equal one can be similar. Bands are
    narrow, as sets with more segments than they need agree by chance in those that are empty.
    """
    edges = [1, next(n for n in range(1, 1000) if most_differing(2 * n + 1, percent))]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, edges[-1] * 5 // 4, -(-edges[-1] * 100 // percent)))
    return np.array(edges)


@cache
def allocation(band: int, words: int, percent: int) -> tuple[int, int, int]:
    """Numbers of segments of a band that are indexed whole, and with their one-deletions, and how many are spare."""
    low, high = int(bands(percent)[band]), int(bands(percent)[band + 1]) - 1
    errors = most_differing(2 * high, percent)

    def cost(deleted: int) -> float:
        whole = errors + 1 - 2 * deleted
        g = low / (whole + deleted)
        by_chance = whole * RARITY ** (words * g) + deleted * (g + 1) * RARITY ** (words * (g - 1))
        return whole + deleted * (1 + g) + COMPARE_COST * CHANCE * by_chance

    deleted = min(range((errors + 1) // 2 + 1), key=cost)
    whole = errors + 1 - 2 * deleted
    for spare in range(whole + 1):
        empty = (whole + spare + 2 * deleted) * np.exp(-0.9 * low / (whole + spare + deleted))  # on average
        if spare >= empty + 2 * np.sqrt(empty):
            return whole + spare, deleted, spare
    return whole, deleted, 0


@cache
def cuts(segments: int) -> np.ndarray:
    """Where equal ranges of the 64-bit universe end, but for the last."""
    return (np.arange(1, segments, dtype=np.float64) * (2.0**64 / segments)).astype(np.uint64)


def index_entries(names: np.ndarray, words: int, percent: int) -> np.ndarray:
    """Index entries of a sorted set: in its own band, and in the next if a larger partner may be there."""
    edges = bands(percent)
    own = int(np.searchsorted(edges, len(names), "right")) - 1
    if own < 1:
        return np.zeros(0, np.uint64)
    reaches = 100 * len(names) >= percent * int(edges[own + 1])
    codes = tb.mix(names)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes)])
    found = []
    for band in (own, own + 1) if reaches else (own,):
        whole, deleted, spare = allocation(band, words, percent)
        n = whole + deleted
        edges = np.concatenate([[0], np.searchsorted(names, cuts(n)), [len(names)]])
        totals = sums[edges[1:]] - sums[edges[:-1]]
        place = tb.mix(np.arange(n, dtype=np.uint64) + np.uint64(band << 40))
        held = np.diff(edges)
        # One deletion empties a segment of one shingle, and a segment with deletions makes up for two others.
        empty = np.count_nonzero(held == 0) + np.count_nonzero(held[whole:] == 0) + np.count_nonzero(held[whole:] == 1)
        least = 1 if empty <= spare else 0
        found.append(tb.mix(totals + place)[held >= least])
        if deleted:
            at = int(edges[whole])
            part = np.repeat(np.arange(whole, n), held[whole:])
            found.append(tb.mix(totals[part] - codes[at:] + place[part])[held[part] > least])
    return np.concatenate(found)


def fine_segments(sizes: np.ndarray) -> np.ndarray:
    """Number of fine segments of sets: a power of two, from half the size up to the size."""
    return 1 << np.maximum(np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64) - 1, 0)


def sketch(names: np.ndarray) -> bytes:
    """Two bits per fine segment, four segments a byte: where the bits differ, the segments do."""
    n = int(fine_segments(np.array(len(names))))
    edges = np.concatenate([[0], np.searchsorted(names, cuts(n)), [len(names)]])
    sums = np.concatenate([[0], np.bitwise_xor.accumulate((names & np.uint64(3)).astype(np.uint8))]).astype(np.uint8)
    codes = np.zeros(-(-n // 4) * 4, np.uint8)
    codes[:n] = sums[edges[1:]] ^ sums[edges[:-1]]
    return (codes[::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6).tobytes()


def halved(sketches: np.ndarray) -> np.ndarray:
    """Sketches, one a row, for half as many segments, each made of two neighbours."""
    both = sketches ^ (sketches >> 2)
    both = (both & 0x03) | ((both >> 2) & 0x0C)
    return both if both.shape[1] == 1 else both[:, ::2] | both[:, 1::2] << 4


def possible(sketches: pa.Array, sizes: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sets at rows a and b may be similar enough, by their sizes and sketches."""
    keep = 100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])
    sketches = sketches.cast(pa.large_binary())
    _, starts, data = sketches.buffers()
    starts, data = np.frombuffer(starts, np.int64)[sketches.offset :], np.frombuffer(data or b"", np.uint8)
    n = fine_segments(sizes)
    ratio = n[a] / n[b]
    todo = np.flatnonzero(keep & (ratio >= 0.5) & (ratio <= 2))  # others can't be compared here, and stay
    kinds = 4 * n[a[todo]] + n[b[todo]]  # tells all pairs of such powers of two apart
    for kind in np.unique(kinds):
        rows = todo[kinds == kind]
        wide = [int(n[x[rows[0]]]) for x in (a, b)]
        step = max(1, COMPARED_BYTES * 4 // max(wide))
        for part in (rows[k : k + step] for k in range(0, len(rows), step)):
            x, y = (data[starts[x[part]][:, None] + np.arange(-(-w // 4))] for x, w in zip((a, b), wide))
            x, y = (halved(z) if w > min(wide) else z for z, w in zip((x, y), wide))
            differ = np.bitwise_count(((x ^ y) | ((x ^ y) >> 1)) & 0x55).sum(axis=1, dtype=np.int64)
            keep[part] = differ <= most_differing(sizes[a[part]] + sizes[b[part]], percent)
    return keep


def summarized(docs: DataFrame, words: int) -> DataFrame:
    """Rows (doc_id, n_shingles, name, sketch) of documents with a text column; equal sets have equal names."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.blocks(batches):
            sets = list(shingle_sets(batch["text"], words))
            names = np.array([tb.mix(x).sum(dtype=np.uint64) for x in sets]).view(np.int64)
            columns = [pa.array([len(x) for x in sets], pa.int64()), pa.array(names), pa.array([sketch(x) for x in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "n_shingles", "name", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(summarize, "doc_id long, n_shingles long, name long, sketch binary")


def indexed(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """A row (doc_id, entry) for every index entry of documents with a text column."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.blocks(batches):
            entries = [index_entries(x, words, percent) for x in shingle_sets(batch["text"], words)]
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(x) for x in entries])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(entries).view(np.int64))], names=["doc_id", "entry"])

    return docs.select("doc_id", "text").mapInArrow(index, "doc_id long, entry long")


def linked(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough, compared exactly.

    Texts meet by pair, so a document with very many partners is spread over all tasks.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.blocks(tb.blocks(batches, "text_a"), "text_b"):
            keep = []
            for x, y in zip(shingle_sets(batch["text_a"], words), shingle_sets(batch["text_b"], words)):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(common > 0 and 100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    a, b = (pairs.join(docs.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")), c) for c in "ab")
    return a.join(b, ["a", "b"]).select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def plausible(pairs: DataFrame, summaries: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that sizes and sketches don't rule out."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n = np.arange(batch.num_rows)
            sizes = np.concatenate([batch["size_a"].to_numpy(), batch["size_b"].to_numpy()])
            sketches = pa.concat_arrays([batch["sketch_a"], batch["sketch_b"]])
            yield batch.select(["a", "b"]).filter(pa.array(possible(sketches, sizes, n, n + len(n), percent)))

    for c in "ab":
        pairs = pairs.join(summaries.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"size_{c}"), F.col("sketch").alias(f"sketch_{c}")), c)
    return pairs.mapInArrow(compare, "a long, b long")


def connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest item that each of `n` items reaches over the edges (a, b)."""
    least = np.arange(n)
    while True:
        before = least.copy()
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        least = least[least]
        if (least == before).all():
            return least


def in_cells(rows: DataFrame, group: str) -> DataFrame:
    """Rows (group, doc_id, ...) with the cell (i, j) that each is in, and its own block.

    A group with many rows is cut into blocks, and each pair of blocks is a cell of its own, so that no
    task holds them all.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / CELL).cast("int").alias("blocks"))
    cells = rows.join(sizes, group).withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return cells.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("blocks", "other")


def possible_links(members: DataFrame, summaries: DataFrame, percent: int) -> DataFrame:
    """Documents of an entry that may link across components: rows (a, b, crowded).

    `members` has rows (entry, doc_id, component), `summaries` has n_shingles and sketch, which tell
    which pairs are possible. Those pairs are returned, but where they outnumber their documents by
    far, as among near copies, only links of each document to one of them, which are marked as crowded. So
    the rows grow with the documents, not with their pairs.
    """
    cells = in_cells(members, "entry").join(summaries, "doc_id").select("entry", "i", "j", "own", "doc_id", "component", "n_shingles", "sketch")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in whole_groups(batches, 3):
            i, j, own, ids, component, sizes = (cell[c].to_numpy() for c in ("i", "j", "own", "doc_id", "component", "n_shingles"))
            sketches = cell["sketch"].combine_chunks()
            begins, ends = map(np.array, group_edges(cell, 3))
            end = np.repeat(ends, ends - begins)
            row, step, found = np.arange(len(ids)), 1, [np.zeros((2, 0), np.int32)]
            while len(row := row[row + step < end[row]]):
                later = row + step
                new = (component[row] != component[later]) & ((i[row] == j[row]) | (own[row] != own[later]))
                a, b = row[new], later[new]
                near = possible(sketches, sizes, a, b, percent)
                found.append(np.stack([a[near], b[near]]).astype(np.int32))
                step += 1
            a, b = np.concatenate(found, axis=1)
            head = connected(len(ids), a, b)
            crowded = np.bincount(head[a], minlength=len(ids)) > CROWD * np.bincount(head, minlength=len(ids))
            few, many = ~crowded[head[a]], np.flatnonzero(crowded[head] & (head != np.arange(len(ids))))
            pairs = np.concatenate([np.stack([ids[a[few]], ids[b[few]]]), np.stack([ids[many], ids[head[many]]])], axis=1)
            pairs = np.sort(pairs, axis=0)
            marks = np.arange(pairs.shape[1]) >= few.sum()
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1]), pa.array(marks)], names=["a", "b", "crowded"])

    keys = ["entry", "i", "j"]
    return cells.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long, crowded boolean").distinct()


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The number of names that each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.int32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[owner[a:b], column[a:b] - first] = 1
        for k in range(0, len(sets), STRIP):
            common[k : k + STRIP] += (holds[k : k + STRIP] @ holds.T).astype(np.int32)
    return common


def similar_heads(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The first set that each one reaches by links; links are listed for a strip of sets at a time."""
    sizes, common = np.array([len(x) for x in sets]), common_counts(sets)
    every = head = np.arange(len(sets))
    for k in range(0, len(sets), STRIP):
        both = common[k : k + STRIP].astype(np.int64)
        a, b = np.nonzero((both > 0) & (100 * both >= percent * (sizes[k : k + STRIP, None] + sizes - both)))
        head = connected(len(sets), np.concatenate([a + k, every]), np.concatenate([b, head]))
    return head


def crowd_links(crowds: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar documents of each crowd, compared exactly.

    `crowds` has rows (a, b) that connect its documents. A crowd has fewer links than documents in each
    cell, as one chain is enough to connect them.
    """

    def link(cell: pa.Table) -> pa.Table:
        ids = cell["doc_id"].to_numpy()
        head = similar_heads(list(shingle_sets(cell["text"].combine_chunks(), words)), percent)
        return pa.table({"a": ids, "b": ids[head]}).filter(pa.array(head != np.arange(len(ids))))

    crowd = components(crowds)
    rows = crowd.select("component", F.col("node").alias("doc_id")).union(crowd.select("component", "component").distinct())
    return in_cells(rows, "component").join(docs.select("doc_id", "text"), "doc_id").groupBy("component", "i", "j").applyInArrow(link, "a long, b long")


def group_edges(table: pa.Table, keys: int) -> tuple[list[int], list[int]]:
    """Begin and end of each run of rows that agree in the first `keys` columns."""
    new = np.ones(table.num_rows + 1, bool)
    new[1:-1] = False
    for k in range(keys):
        column = table.column(k).to_numpy()
        new[1:-1] |= column[1:] != column[:-1]
    edges = np.flatnonzero(new).tolist()
    return edges[:-1], edges[1:]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Sorted batches cut anew, so that no group of rows with equal keys is in two of them."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        last = group_edges(held, keys)[0][-1:] or [0]
        if last[0]:
            yield held.slice(0, last[0])
            held = held.slice(last[0])
    if held is not None and held.num_rows:
        yield held


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Each document's group of near duplicates: rows (doc_id, n_shingles, component_id).

    Documents link when their sets of `words`-word shingles have a Jaccard similarity of at least
    `percent` in a hundred; component_id is the smallest doc_id reachable by links. Documents
    without words, or null text, link with nothing. Repeated rows and
    null ids are handled as in `distinct_documents`.
    """
    bound_batches(docs.sparkSession)
    docs = distinct_documents(docs)
    index = stored(summarized(docs, words), "index")
    summaries = index.select("doc_id", "n_shingles", "sketch")
    of_entry = Window.partitionBy("entry")
    entries = indexed(docs, words, percent).select("*", F.min("doc_id").over(of_entry).alias("head"), F.max("doc_id").over(of_entry).alias("last"))
    sets = index.where("n_shingles > 0").groupBy("n_shingles", "name").agg(F.min("doc_id").alias("b"))
    copies = index.select(F.col("doc_id").alias("a"), "n_shingles", "name").join(sets, ["n_shingles", "name"]).select("a", "b").where("a <> b")
    shared = entries.where("head <> last").drop("last")  # a head is the first of its copies
    shared = stored(shared.join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti"), "shared")

    votes = shared.where("doc_id <> head").groupBy("doc_id", "head").count()
    first = votes.groupBy("doc_id").agg(F.max(F.struct("count", (-F.col("head")).alias("head"))).alias("best"))
    first = plausible(first.select((-F.col("best.head")).alias("a"), F.col("doc_id").alias("b")), summaries, percent)
    first = stored(first, "first-pairs")
    links = stored(linked(first, docs, words, percent).union(copies), "first-links")
    group = components(links)

    def labelled(rows: DataFrame) -> DataFrame:
        found = rows.join(group.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        return found.withColumn("component", F.coalesce("component", "doc_id"))

    rows = labelled(shared.select("entry", "doc_id"))
    # Near copies share many entries; of entries with the very same documents one is enough.
    same = [F.count("*").alias("n"), *(F.bit_xor(F.xxhash64("doc_id", F.lit(k))).alias(f"x{k}") for k in (1, 2))]
    mixed = rows.groupBy("entry").agg(F.min("component").alias("least"), F.max("component").alias("most"), *same).where("least <> most")
    mixed = mixed.groupBy("n", "x1", "x2").agg(F.min("entry").alias("entry"))
    members = stored(rows.join(mixed.select("entry"), "entry"), "members")
    found = stored(possible_links(members, summaries, percent), "possible-links")
    links = links.union(linked(found.where("not crowded").select("a", "b"), docs, words, percent))
    crowds = found.where("crowded").select("a", "b")
    if not crowds.isEmpty():
        links = links.union(crowd_links(crowds, docs, words, percent))
    group = components(links)
    return labelled(index.select("doc_id", "n_shingles")).select("doc_id", "n_shingles", F.col("component").alias("component_id"))
