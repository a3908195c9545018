"""Token ids and token counts of whole texts, encoding each distinct pre-token once.

A byte-pair vocabulary never merges across the pre-tokens that its split pattern finds, so a
text's ids are those of its pre-tokens in order. Texts of ASCII and Latin letters are split here
for a whole block at once; any other text, and one that may hold a special token, is split by the
tokenizer's own rules, or goes to the tokenizer as it is where its ids are wanted.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from airtrail.llm import textblocks as tb

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
_OTHER, _SPACE, _LETTER, _DIGIT = range(4)
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[tb.SPACE] = _SPACE
_KINDS[[*range(65, 91), *range(97, 123), *range(0x80, 0x100)]] = _LETTER
_KINDS[48:58] = _DIGIT
_UNUSUAL = np.zeros(256, bool)
_UNUSUAL[[*range(0x09), *range(0x0E, 0x20), 0xC2, *range(0xCA, 0x100)]] = True
#: Two-byte characters among the Latin letters that are no letter (the multiplication and division
#: signs) or whose lower case is two characters (I with a dot), and how special tokens begin.
_UNUSUAL_PAIRS = [b"\xc3\x97", b"\xc3\xb7", b"\xc4\xb0", b"<|"]
_CACHED = 1_500_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def unusual(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts hold anything but ASCII and Latin letters, or may hold a special token."""
    found = _UNUSUAL[data]
    for first, second in _UNUSUAL_PAIRS:
        found[:-1] |= (data[:-1] == first) & (data[1:] == second)
    return tb.group_sums(found, offsets) > 0


def split(data: np.ndarray, offsets: np.ndarray, keep_spaces: bool) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all pre-tokens of a block.

    With `keep_spaces` a space joins the pre-token after it and other white space is kept, as in
    byte-level vocabularies; else white space is dropped and every digit stands alone.
    """
    n = len(data)
    kind = _KINDS[data]
    begins = np.ones(n + 1, bool)
    begins[1:n] = kind[1:] != kind[:-1]
    begins[offsets] = True
    if keep_spaces:
        last = np.flatnonzero((kind == _SPACE) & begins[1:])  # the last character of each run of white space
        last = last[~np.isin(last + 1, offsets)]
        begins[last] = True
        begins[last + 1] = data[last] != 0x20
    else:
        begins[:n] |= kind == _DIGIT
    quote = np.flatnonzero((data == 0x27) & begins[:n])
    if len(quote):
        text_end = offsets[np.searchsorted(offsets, quote, "right")]
        low = tb.LOWER if not keep_spaces else np.arange(256, dtype=np.uint8)
        one, two = (np.where(quote + k < text_end, low[data[np.minimum(quote + k, n - 1)]], 0) for k in (1, 2))
        short = np.isin(one, np.frombuffer(b"stmd", np.uint8))
        long = ((one == 0x72) | (one == 0x76)) & (two == 0x65) | (one == 0x6C) & (two == 0x6C)
        for at, size in ((quote[short], 2), (quote[long], 3)):
            begins[at + 1] = False
            begins[at + size] = True
    edges = np.flatnonzero(begins)
    starts, ends = edges[:-1], edges[1:]
    if not keep_spaces:
        wanted = kind[starts] != _SPACE
        starts, ends = starts[wanted], ends[wanted]
    return starts, ends


def rank_encoder(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """A faster encoder of single pre-tokens with the same ids, for byte-level vocabularies.

    It merges the pair whose union has the lowest id, which equals the tokenizer's order of merges
    only if ids rise with the merges; otherwise there is none.
    """
    model = json.loads(tokenizer.to_str())["model"]
    vocab, merges = model["vocab"], [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    made = [vocab["".join(m)] for m in merges]
    if model.get("end_of_word_suffix") or any(b <= a for a, b in zip(made, made[1:])):
        return None
    # Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    to_byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ranks = {bytes(to_byte[c] for c in token): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})


class PieceTable:
    """The pieces of every pre-token met so far, found by the pre-token's 64-bit name.

    The table is emptied when it passes a fixed number of entries, so its memory is bounded.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keep_spaces = not self.tokenizer.model.end_of_word_suffix
        self.ranked = rank_encoder(self.tokenizer)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.clear()

    def clear(self) -> None:
        self.names = np.zeros(0, np.uint64)
        self.rows = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.first = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.sizes: dict[str, int] = {}

    def encode(self, texts: list[str], single: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and all ids; `single` says that each text is one pre-token."""
        if single and self.ranked:
            found = list(map(self.ranked.encode_ordinary, texts))
        else:
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return counts, np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum()))

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The table's row for each pre-token; unknown ones are encoded first."""
        names = tb.range_hashes(tb.running_hash(tb.BYTE_CODES[data]), starts, ends)
        distinct, where, back = np.unique(names, return_index=True, return_inverse=True)
        if len(self.names) + len(distinct) > _CACHED:
            self.clear()
        at = np.searchsorted(self.names, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.names)
        new[inside] = self.names[at[inside]] != distinct[inside]
        if new.any():
            raw = data.tobytes()
            counts, ids = self.encode([raw[a:b].decode() for a, b in zip(starts[where[new]].tolist(), ends[where[new]].tolist())], single=True)
            self.names = np.insert(self.names, at[new], distinct[new])
            self.rows = np.insert(self.rows, at[new], np.arange(len(self.counts), len(self.counts) + len(counts)))
            self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(counts) - counts])
            self.counts = np.concatenate([self.counts, counts])
            self.ids = np.concatenate([self.ids, ids])
        return self.rows[np.searchsorted(self.names, distinct)][back]

    def any_text_count(self, text: str) -> int:
        """Number of ids of a text in any script; a special token in it counts as one."""
        parts = self.special.split(text)
        if normalizer := self.tokenizer.normalizer:
            parts = map(normalizer.normalize_str, parts)
        words = Counter(word for part in parts for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part))
        if len(self.sizes) + len(words) > _CACHED:
            self.sizes.clear()
        for word in words.keys() - self.sizes.keys():
            self.sizes[word] = len(self.tokenizer.model.tokenize(word))
        return len(self.special.findall(text)) + sum(n * self.sizes[word] for word, n in words.items())

    def text_counts(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text: its pre-token frequencies times the pieces of each pre-token."""
        data, offsets = tb.utf8(texts)
        whole = unusual(data, offsets)
        starts, ends = split(data, offsets, self.keep_spaces)
        rows = self.lookup(data, starts, ends)
        counts = tb.group_sums(self.counts[rows], np.searchsorted(starts, offsets))
        if whole.any():
            counts[whole] = [self.any_text_count(text) for text in texts.filter(pa.array(whole)).to_pylist()]
        return counts

    def text_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts one after another, and where each text's ids begin (and the last end)."""
        data, offsets = tb.utf8(texts)
        whole = unusual(data, offsets)
        starts, ends = split(data, offsets, self.keep_spaces)
        rows = self.lookup(data, starts, ends)
        counts = self.counts[rows]
        ids = self.ids[tb.ragged(self.first[rows], counts)]
        before = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]
        if whole.any():
            parts = np.split(ids, before[1:-1])
            counts, encoded = self.encode(texts.filter(pa.array(whole)).to_pylist())
            for k, own in zip(np.flatnonzero(whole).tolist(), np.split(encoded, np.cumsum(counts)[:-1])):
                parts[k] = own
            ids = np.concatenate(parts)
            before = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return ids, before


_tables: dict[str, PieceTable] = {}


def piece_table(path: str) -> PieceTable:
    """The piece table of a vocabulary file, kept for the life of a Python worker."""
    if path not in _tables:
        _tables[path] = PieceTable(path)
    return _tables[path]
