"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases at places that depend only on the few symbols around them:
deterministic coin tossing recolors neighbouring symbols until six colors are left, and each local
maximum begins a phrase. Phrases are named by their content and parsed again, so equal passages
get the same inner phrase names at every level, wherever they stand. A fingerprint keeps the
smallest phrase names; two fingerprints estimate how many phrases their texts share.

Null counts as the empty text, whose fingerprint is the empty string. Equal texts have equal
fingerprints. The last document is followed by the first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrail.llm import textblocks as tb
from airtrail.llm.documents import distinct_documents

LEVELS = 3
KEPT_NAMES = 64

_pairs = np.arange(65536)
_low = (_pairs >> 8 ^ _pairs & 255) & -(_pairs >> 8 ^ _pairs & 255)
#: One round of coin tossing for (previous, own) color: twice the lowest bit in which they differ,
#: plus the own value of that bit. Colors that differ from their neighbour's still do afterwards.
TOSS = (2 * np.bitwise_count(np.maximum(_low - 1, 0)) + ((_pairs & _low) != 0)).astype(np.uint8)
_NONE = 255


def _toss(colors: np.ndarray, first: np.ndarray) -> np.ndarray:
    before = np.empty(len(colors), np.uint16)
    before[1:] = colors[:-1]
    before[first] = _NONE
    return TOSS[before << np.uint16(8) | colors]


def _first_colors(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Colors under 128 for 64-bit names, by the same rule."""
    before = np.empty_like(names)
    before[1:] = names[:-1]
    before[first] = ~names[first]
    differ = names ^ before
    low = differ & (~differ + np.uint64(1))
    return (2 * np.bitwise_count(low - np.uint64(1)) + ((names & low) != 0)).astype(np.uint8)


def parse(codes: np.ndarray, colors: np.ndarray | None, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of each sequence, and the number of phrases before each sequence.

    `codes` holds the sequences' 64-bit symbols, `before` where each sequence begins. A run of
    one symbol counts as one symbol when places to cut are sought, so it never blocks the parse.
    """
    n = len(codes)
    begins = before[:-1][np.diff(before) > 0]
    head = np.ones(n, bool)
    head[1:] = codes[1:] != codes[:-1]
    head[begins] = True
    at = np.flatnonzero(head)
    first = np.searchsorted(at, begins)
    own = colors[at] if colors is not None else _first_colors(codes[at], first)
    for _ in range(3):
        own = _toss(own, first)
    cut = np.ones(len(at), bool)
    cut[1:] = own[1:] > own[:-1]
    cut[:-1] &= own[:-1] > own[1:]
    cut[first] = True
    starts = at[cut]
    names = tb.range_hashes(tb.running_hash(codes), starts, np.append(starts[1:], n))
    return names, np.searchsorted(starts, before)


def fingerprints(texts: pa.Array, kept: int = KEPT_NAMES, levels: int = LEVELS) -> list[np.ndarray]:
    """For each text, the `kept` smallest phrase names of all levels but the lowest, as 32-bit numbers."""
    data, before = tb.utf8(texts)
    codes, colors = tb.BYTE_CODES[data], data
    names, groups = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for level in range(levels):
        codes, before = parse(codes, colors, before)
        colors = None
        if level:
            names.append((codes >> np.uint64(32)).astype(np.uint32))
            groups.append(tb.owners(before))
    keys = np.unique(np.concatenate(groups).astype(np.uint64) << np.uint64(32) | np.concatenate(names))
    edges = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    return [keys[a : min(b, a + kept)].astype(np.uint32) for a, b in zip(edges[:-1], edges[1:])]


def likeness(a: np.ndarray, b: np.ndarray, kept: int = KEPT_NAMES) -> float:
    """Estimated share of common phrases, from the smallest names of both; exact for short texts."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    union = np.union1d(a, b)[:kept]
    return float((np.isin(union, a) & np.isin(union, b)).mean())


def to_hex(names: np.ndarray) -> str:
    return names.astype(">u4").tobytes().hex()


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by the beginning of another text."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def with_next(docs: DataFrame, blocks: int) -> DataFrame:
    """Deal documents into runs of ascending doc_id, each followed by the first document after it.

    That document appears again with `guest` true; the first of all follows the last. Only the
    runs' borders and first ids, about `blocks` numbers each, pass through the driver.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Quantiles are doubles, which can't tell large ids apart: they only say where to cut.
    quantiles = docs.stat.approxQuantile("doc_id", [k / blocks for k in range(1, blocks)], 0.25 / blocks)
    borders = np.array(sorted({min(int(x), (1 << 63) - 1) for x in quantiles}), np.int64)

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, ids, "right"), dtype="int32")

    docs = docs.withColumn("run", part_of("doc_id"))
    firsts = {r["run"]: r["first"] for r in docs.groupBy("run").agg(F.min("doc_id").alias("first")).collect()}
    runs = sorted(firsts)
    previous = np.zeros(len(borders) + 1, np.int64)  # of runs with documents
    previous[runs] = runs[-1:] + runs[:-1]
    before = F.get(F.lit(previous.tolist()), F.col("run")).cast("int")
    opens = F.col("doc_id").isin(list(firsts.values()))
    own = F.struct("run", F.lit(False).alias("guest"))
    places = F.when(opens, F.array(own, F.struct(before.alias("run"), F.lit(True).alias("guest")))).otherwise(F.array(own))
    return docs.select(F.inline(places), "doc_id", "text")


SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
    " near_edited double, near_next double"
)


def compare_neighbours(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint rows of (run, guest, doc_id, text), sorted so, against their edits and their followers."""
    held = None
    for batch in tb.blocks(rows):
        table = pa.Table.from_batches([batch] if held is None else [held, batch])
        held = batch.slice(batch.num_rows - 1)
        guest, ids = table["guest"].to_pylist(), table["doc_id"].to_pylist()
        texts = table["text"].to_pylist()
        keep = [k for k in range(len(ids) - 1) if not guest[k]]
        changed = [edited(texts[k], texts[k + 1]) for k in keep]
        own = fingerprints(table["text"].combine_chunks())
        new = fingerprints(pa.array(changed, pa.string()))
        columns = [
            [ids[k] for k in keep],
            [len(texts[k]) for k in keep],
            [hashlib.sha256(text.encode()).hexdigest() for text in changed],
            [to_hex(own[k]) for k in keep],
            [to_hex(names) for names in new],
            [likeness(own[k], names) for k, names in zip(keep, new)],
            [likeness(own[k], own[k + 1]) for k in keep],
        ]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def fingerprint_documents(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """Fingerprint every document, its edited text, and compare both and the next document.

    The edited text has its last quarter of code points replaced by the first as many of the next
    document. Repeated rows and null ids are handled as in `distinct_documents`; other columns than
    doc_id and text are ignored.
    """
    docs = distinct_documents(docs.select("doc_id", "text"))
    blocks = blocks or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = with_next(docs, blocks).repartition("run").sortWithinPartitions("run", "guest", "doc_id")
    return placed.mapInArrow(compare_neighbours, SCHEMA)
