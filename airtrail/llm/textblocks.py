"""Vectorized helpers for functions that run over Arrow batches of texts.

A block is the concatenated UTF-8 bytes of some texts and the offsets where each text begins.
Words and byte ranges are named by 64-bit hashes, computed for a whole block at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Maps A-Z to a-z and leaves every other byte, so that texts stay valid UTF-8.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each hold about `size` bytes; one text is never cut."""
    for batch in batches:
        ends = utf8(batch.column(column))[1][1:]
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts one after another, and where each begins (and the last ends); null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def powers(name: str, base: np.uint64, n: int) -> np.ndarray:
    """The first `n` powers of an odd number modulo 2**64, kept between calls."""
    if len(_powers.get(name, ())) < n:
        grown = np.full(n + n // 4, base, np.uint64)
        grown[0] = 1
        _powers[name] = np.multiply.accumulate(grown)
    return _powers[name][:n]


def running_hash(codes: np.ndarray) -> np.ndarray:
    """Prefix sums from which `range_hashes` names any range of the 64-bit codes."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers("step", _STEP, len(codes)), out=total[1:])
    return total


def range_hashes(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit name for each range: equal content has equal names, wherever it stands."""
    shift = powers("back", _BACK, len(running))[starts]
    return mix((running[ends] - running[starts]) * shift + (ends - starts).astype(np.uint64) * _BACK)


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in a block, and the number of words before each text."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~separators[data]
    first = solid[1:] & ~solid[:-1]
    last = ~solid[1:] & solid[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[solid[cuts] & solid[cuts + 1]]  # a text that ends in a word, before one that begins with a word
    first[cuts] = last[cuts] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, np.searchsorted(starts, offsets)


def owners(counts: np.ndarray) -> np.ndarray:
    """The group number of every item, from the number of items before each group."""
    return np.repeat(np.arange(len(counts) - 1), np.diff(counts))


def group_sums(values: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Sum of each group's values, zero for an empty group."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[before[1:]] - total[before[:-1]]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start+1, ... of every range, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)
