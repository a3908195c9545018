"""Token-id files compressed by a pair grammar, with random access to every document.

A shard holds the ids of consecutive documents. Frequent neighbouring pairs are replaced by new
symbols, round after round; the rules, their expansion lengths and the shortened sequence are
stored. A pair never spans two documents, so one document expands without its neighbours.

Files are Parquet, one row per shard:

==============  ===========================================================================
run, shard      place in the order of documents: ids ascend with (run, shard)
base            first symbol that is a rule; smaller ones are token ids
rules           uint32 pairs (left, right), rule r being symbol base + r; earlier rules only
rule_lengths    uint32 number of ids that each rule expands to
doc_ids         int64 per document, ascending
doc_symbols     uint32 per document: its symbols in `symbols`
n_ids           ids of all documents of the shard
symbols         uint16 if all symbols fit, else uint32
==============  ===========================================================================

All numbers are little-endian.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrail.llm import textblocks as tb
from airtrail.llm.documents import distinct_documents
from airtrail.llm.pieces import BYTE_LEVEL, piece_table, tokenizer_path
from airtrail.session import new_work_dir

END_ID = 0
#: A stored rule: two symbols and its expansion length.
RULE_BYTES = 12
_SHARD_SCHEMA = (
    "run int, shard int, base long, rules binary, rule_lengths binary, doc_ids binary, doc_symbols binary, n_ids long, symbols binary"
)


def frequent_pairs(symbols: np.ndarray, at: np.ndarray, least_uses: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pairs that begin at least so often at the places `at`: (places, pair of each place, pairs, uses)."""
    pairs = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
    slots = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int64)
    maybe = np.bincount(slots, minlength=1 << 18)[slots] >= least_uses
    distinct, kind, uses = np.unique(pairs[maybe], return_inverse=True, return_counts=True)
    often = (uses >= least_uses)[kind]
    return at[maybe][often], kind[often], distinct, uses


def without_overlaps(at: np.ndarray, kind: np.ndarray, uses: np.ndarray) -> np.ndarray:
    """Which of some ascending places to replace: of two that overlap the more frequent pair, in runs every other one."""
    place = np.empty(len(uses), np.int64)
    place[np.argsort(uses, kind="stable")] = np.arange(len(uses))
    rank, overlaps = place[kind], at[1:] == at[:-1] + 1
    wins = np.ones(len(at), bool)
    wins[1:] &= ~overlaps | (rank[1:] >= rank[:-1])
    wins[:-1] &= ~overlaps | (rank[:-1] >= rank[1:])
    chosen = np.flatnonzero(wins)
    begins = np.flatnonzero(np.concatenate([[True], at[chosen[1:]] != at[chosen[:-1]] + 1]))
    turn = np.arange(len(chosen)) - np.repeat(begins, np.diff(np.append(begins, len(chosen))))
    return chosen[turn % 2 == 0]


def compress(ids: np.ndarray, before: np.ndarray, least_uses: int | None = None) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs by rules: (first rule symbol, rules, symbols, symbols before each document).

    Rounds go on until no pair saves more bytes than its rule takes, or until another rule would widen
    every symbol from two bytes to four. A pair that is too rare can only grow more frequent with a new
    symbol in it, so a round looks at the frequent pairs of the round before and around new symbols.
    """
    base = int(ids.max()) + 1 if len(ids) else 0
    width, symbol_limit = (2, 1 << 16) if base <= 1 << 16 else (4, 1 << 32)
    least_uses = least_uses or RULE_BYTES // width + 1
    symbols, before, rules, top = ids.astype(np.uint32), before.copy(), [np.zeros((0, 2), np.uint64)], base
    closes = np.zeros(len(ids), bool)  # the last symbol of each document begins no pair
    closes[before[1:][before[1:] > 0] - 1] = True
    at = np.flatnonzero(~closes)
    while top < symbol_limit:
        at, kind, distinct, uses = frequent_pairs(symbols, at, least_uses)
        if not len(at):
            break
        chosen = without_overlaps(at, kind, uses)
        places, kinds = at[chosen], kind[chosen]
        replaced = np.bincount(kinds, minlength=len(distinct))
        ruled = replaced >= least_uses
        if ruled.sum() > symbol_limit - top:
            ruled &= replaced > np.sort(replaced)[::-1][symbol_limit - top]
        if not ruled.any():
            break
        places, kinds = places[ruled[kinds]], (np.cumsum(ruled) - 1)[kinds[ruled[kinds]]]
        symbols[places] = top + kinds
        closes[places] = closes[places + 1]
        again = np.zeros(len(symbols) + 1, bool)  # one more, for the place before the first
        again[at] = again[places] = again[places - 1] = True
        kept = np.ones(len(symbols), bool)
        kept[places + 1] = False
        before = np.concatenate([[0], np.cumsum(kept)])[before]
        symbols, closes, again = symbols[kept], closes[kept], again[:-1][kept]
        at = np.flatnonzero(again & ~closes)
        found = distinct[ruled]
        rules.append(np.stack([found >> np.uint64(32), found & np.uint64(0xFFFFFFFF)], 1))
        top += len(found)
    return base, np.concatenate(rules).astype("<u4"), symbols, before


def rule_lengths(base: int, rules: np.ndarray) -> np.ndarray:
    """Number of ids that each rule expands to."""
    lengths = np.zeros(len(rules), np.int64)
    while len(open_rules := np.flatnonzero(lengths == 0)):
        sides = rules[open_rules].astype(np.int64) - base
        parts = np.where(sides < 0, 1, lengths[np.maximum(sides, 0)])
        lengths[open_rules] = np.where(parts.all(axis=1), parts.sum(axis=1), 0)
    return lengths


def expand(symbols: np.ndarray, base: int, rules: np.ndarray) -> np.ndarray:
    """The ids that some symbols stand for."""
    symbols = symbols.astype(np.uint32)
    while (ruled := symbols >= base).any():
        at = np.arange(len(symbols)) + np.cumsum(ruled) - ruled
        wider = np.empty(len(symbols) + int(ruled.sum()), np.uint32)
        wider[at] = symbols
        both = rules[symbols[ruled] - base]
        wider[at[ruled]], wider[at[ruled] + 1] = both[:, 0], both[:, 1]
        symbols = wider
    return symbols


def expand_shard(symbols: np.ndarray, base: int, rules: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ids of a whole shard: every rule is expanded once and copied wherever it stands."""
    ids = np.concatenate([np.arange(base, dtype=np.uint32), expand(np.arange(base, base + len(rules)), base, rules)])
    return ids[tb.ragged((np.cumsum(lengths) - lengths)[symbols], lengths[symbols])]


def read_document(shard: dict, doc_id: int) -> np.ndarray:
    """Ids of one document of a shard row, expanding nothing else."""
    k = int(np.searchsorted(np.frombuffer(shard["doc_ids"], "<i8"), doc_id))
    ends = np.cumsum(np.frombuffer(shard["doc_symbols"], "<u4"))
    width = "<u2" if len(shard["symbols"]) == 2 * int(ends[-1]) else "<u4"
    symbols = np.frombuffer(shard["symbols"], width)[int(ends[k - 1]) if k else 0 : int(ends[k])]
    return expand(symbols, shard["base"], np.frombuffer(shard["rules"], "<u4").reshape(-1, 2))


def write_token_files(docs: DataFrame, folder: str, path: str | None = None, end_id: int = END_ID) -> None:
    """Write the ids of all documents, each closed by `end_id`, in ascending doc_id order.

    Null counts as the empty text. The folder must not exist. Repeated rows and null ids are
    handled as in `distinct_documents`.
    """
    docs = distinct_documents(docs.select("doc_id", "text"))
    path = path or tokenizer_path(BYTE_LEVEL)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, run = piece_table(path), TaskContext.get().partitionId()
        for shard, batch in enumerate(tb.blocks(batches)):
            ids, before = table.text_ids(batch["text"])
            ids = np.insert(ids, before[1:], end_id)
            base, rules, symbols, starts = compress(ids, before + np.arange(len(before)))
            width = "<u2" if base + len(rules) <= 65536 else "<u4"
            row = {
                "run": run, "shard": shard, "base": base, "rules": rules.tobytes(),
                "rule_lengths": rule_lengths(base, rules).astype("<u4").tobytes(),
                "doc_ids": batch["doc_id"].to_numpy().astype("<i8").tobytes(),
                "doc_symbols": np.diff(starts).astype("<u4").tobytes(),
                "n_ids": len(ids), "symbols": symbols.astype(width).tobytes(),
            }
            types = [pa.int32(), pa.int32(), pa.int64(), *[pa.binary()] * 4, pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, _SHARD_SCHEMA).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """A row per document from token files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(folder)
    in_run = Window.partitionBy("run").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    runs = shards.groupBy("run").agg(F.sum("n_ids").alias("n"))  # one row per task that wrote
    runs = runs.select("run", F.coalesce(F.sum("n").over(Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before_run"))
    places = shards.select("run", "shard", F.coalesce(F.sum("n_ids").over(in_run), F.lit(0)).alias("before_shard"))
    places = places.join(runs, "run").select("run", "shard", (F.col("before_run") + F.col("before_shard")).alias("first"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                shard = {c: batch[c][k].as_py() for c in batch.schema.names}
                rules = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
                sizes = np.frombuffer(shard["doc_symbols"], "<u4").astype(np.int64)
                symbols = np.frombuffer(shard["symbols"], "<u2" if len(shard["symbols"]) == 2 * int(sizes.sum()) else "<u4")
                lengths = np.concatenate([np.ones(shard["base"], np.int64), np.frombuffer(shard["rule_lengths"], "<u4")])
                counts = tb.group_sums(lengths[symbols], np.concatenate([[0], np.cumsum(sizes)]))
                ends = np.cumsum(counts)
                raw = memoryview(expand_shard(symbols, shard["base"], rules, lengths).astype("<u4")).cast("B")
                crc = [zlib.crc32(raw[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), counts.tolist())]
                columns = [np.frombuffer(shard["doc_ids"], "<i8"), shard["first"] + ends - counts, counts, crc]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    placed = shards.join(places, ["run", "shard"])
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def round_trip(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write token files under the shared checkpoint folder and read every document's ids back."""
    folder = new_work_dir(docs.sparkSession, "token-files")
    write_token_files(docs, folder, path)
    return read_token_files(docs.sparkSession, folder)
