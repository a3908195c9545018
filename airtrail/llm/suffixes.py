"""Suffix arrays by two-stage sorting, and the prefixes that neighbours in them share."""

from __future__ import annotations

import numpy as np


def words_at(data: np.ndarray, beyond: int) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number, zeros following the end."""
    padded = np.zeros(len(data) + beyond + 8, np.uint64)
    padded[: len(data)] = data
    for step in (1, 2, 4):
        padded[:-step] = padded[:-step] << np.uint64(8 * step) | padded[step:]
    return padded[: len(data) + beyond]


def _sort_directly(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by the `depth` bytes from each on; only ties are compared further."""
    at = at[np.argsort(words[at], kind="stable")]
    key = words[at]
    group = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])]) if len(at) else np.zeros(0, np.int64)
    for k in range(8, depth, 8):
        tied = np.zeros(len(at), bool)
        tied[1:] = group[1:] == group[:-1]
        tied[:-1] |= tied[1:]
        open_ = np.flatnonzero(tied)
        if not len(open_):
            break
        key = words[at[open_] + k]
        order = np.lexsort((key, group[open_]))
        at[open_], key = at[open_[order]], key[order]
        new = np.zeros(len(at), np.int64)
        new[open_[1:]] = (key[1:] != key[:-1]) & (group[open_[1:]] == group[open_[:-1]])
        group = group * 1 + np.cumsum(new)
    return at


def suffix_array(data: np.ndarray, depth: int, words: np.ndarray | None = None) -> np.ndarray:
    """All positions of a byte array, ordered by the `depth` bytes from each on.

    Only suffixes smaller than their successor are sorted directly. The others stand before them
    in the bucket of their first byte, in the order of their successors, so one scan over the
    buckets puts them in place. The end counts as smaller than any byte.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    words = words_at(data, depth) if words is None else words
    changes = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)
    rises = np.append(data[changes[:-1] + 1] > data[changes[:-1]], False)
    smaller = np.repeat(rises, np.diff(np.concatenate([[-1], changes])))
    direct = _sort_directly(words, np.flatnonzero(smaller), depth)
    edges = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([n - 1]))
    done = []
    for byte in np.flatnonzero(np.bincount(data, minlength=256)).tolist():
        for wave in induced[byte]:  # grows while runs of this byte induce their own predecessors
            before = wave[wave > 0] - 1
            before = before[data[before] == byte]
            if len(before):
                induced[byte].append(before)
        bucket = np.concatenate([*induced[byte], direct[edges[byte] : edges[byte + 1]]])
        done.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        order = before[np.argsort(data[before], kind="stable")]
        ends = np.searchsorted(data[order], np.arange(byte + 1, 257))
        for k in np.flatnonzero(np.diff(ends)).tolist():
            induced[byte + 1 + k].append(order[ends[k] : ends[k + 1]])
    return np.concatenate(done)


def shares_prefix(words: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix has its first `length` bytes (eight at least) in common with the one before it."""
    same = np.zeros(len(order), bool)
    same[1:] = True
    for k in (*range(0, length - 8, 8), length - 8):
        left = np.flatnonzero(same)
        same[left] = words[order[left] + k] == words[order[left - 1] + k]
    return same
