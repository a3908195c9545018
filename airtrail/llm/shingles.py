"""Sets of word shingles, as sorted 64-bit names."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from airtrail.llm import textblocks as tb

_PLACES = tb.mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the distinct runs of `words` consecutive words, with A-Z in lower case.

    A text of fewer words has its whole sequence as its one shingle, one without words has none.
    """
    data, offsets = tb.utf8(texts)
    data = tb.LOWER[data]
    starts, ends, before = tb.words(data, offsets)
    names = tb.range_hashes(tb.running_hash(tb.BYTE_CODES[data]), starts, ends)
    runs = np.zeros(max(len(names) - words + 1, 0), np.uint64)
    for k in range(words):
        runs += names[k : k + len(runs)] * _PLACES[k]
    runs = tb.mix(runs)
    for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
        if b - a >= words:
            yield np.unique(runs[a : b - words + 1])
        elif b > a:
            yield tb.mix(np.array([(names[a:b] * _PLACES[: b - a]).sum() + np.uint64(b - a)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
