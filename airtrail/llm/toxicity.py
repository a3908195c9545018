"""Toxicity by multiple-instance learning: labels of documents teach scores of sentences.

A document is toxic if any of its sentences is, so its probability is the noisy-or of theirs. A
sentence is scored by the weights of its telling words; without any it adds nothing, so a text isn't
toxic for being long. A constant leak stands for labels that no sentence
explains, so that they don't teach wrong words. The sentence scores then show where the toxic
passages are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrail.llm import textblocks as tb

FEATURES = 1 << 18
SAMPLE = 12_000
CHANCE = 2.0  # negative logarithm of the chance that any word is kept by accident
ROUNDS = 150
THRESHOLD = 0.7

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[b for b in range(128) if not chr(b).isalnum()]] = True
_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?\n")] = True


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    leak: float


def sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word codes; words before each sentence; sentences before each text; byte range of each sentence."""
    data, offsets = tb.utf8(texts)
    low = tb.LOWER[data]
    starts, ends, before = tb.words(low, offsets, _PUNCTUATION)
    codes = (tb.range_hashes(tb.running_hash(tb.BYTE_CODES[low]), starts, ends) % np.uint64(FEATURES)).astype(np.uint32)
    stops = np.concatenate([[0], np.cumsum(_STOPS[data])])[starts]
    heads = np.ones(len(starts), bool)
    heads[1:] = stops[1:] != stops[:-1]
    heads[before[:-1][np.diff(before) > 0]] = True
    first = np.flatnonzero(heads)
    edges = np.append(first, len(starts))
    origin = offsets[np.searchsorted(offsets, starts[first], "right") - 1] if len(first) else first
    return codes, edges, np.searchsorted(first, before), starts[first] - origin, ends[edges[1:] - 1] - origin


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def telling_words(pairs: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """Which word codes stand in toxic documents so often that chance doesn't explain it.

    `pairs` holds document * FEATURES + code once for each word of a document. The bound on chance
    tightens with the number of words tested, so noise in the labels teaches none of them.
    """
    docs, codes = np.divmod(pairs, FEATURES)
    n = np.bincount(codes, minlength=FEATURES)
    rate = np.bincount(codes, toxic[docs], FEATURES) / np.maximum(n, 1)
    p = np.clip(rate, 1e-12, 1 - 1e-12)
    evidence = n * (p * np.log(p / share) + (1 - p) * np.log((1 - p) / (1 - share)))
    return (rate > share) & (evidence > np.log((n > 0).sum() + 1) + CHANCE)


def fit_toxicity(docs: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from documents (doc_id, text, toxic) with toxic 0 or 1; null labels are skipped.

    At most about `sample` documents are used, picked by a hash of doc_id.
    """
    docs = docs.where("toxic is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic")
    n = docs.count()
    docs = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(sample / max(n, 1)) * (1 << 30))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.blocks(batches):
            codes, words, texts, _, _ = sentences(batch["text"])
            lengths = np.diff(words).astype(np.uint32)
            cut = words[texts]
            rows = [codes[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:])], [lengths[a:b].tobytes() for a, b in zip(texts[:-1], texts[1:])]
            yield pa.RecordBatch.from_arrays([batch["toxic"].cast(pa.int32()), *(pa.array(r, pa.binary()) for r in rows)], names=["toxic", "codes", "lengths"])

    found = docs.mapInArrow(read, "toxic int, codes binary, lengths binary").toArrow()
    toxic = np.array(found["toxic"].to_pylist(), bool)
    codes = np.frombuffer(b"".join(found["codes"].to_pylist()), np.uint32).astype(np.int64)
    lengths = np.frombuffer(b"".join(found["lengths"].to_pylist()), np.uint32).astype(np.int64)
    texts = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found["lengths"].to_pylist()])]).astype(np.int64)
    sentence = np.repeat(np.arange(len(lengths)), lengths)
    text = tb.owners(texts)
    share = min(max(toxic.mean(), 1e-3), 0.5) if len(toxic) else 1e-3
    known = telling_words(np.unique(text[sentence] * FEATURES + codes), toxic, share)[codes]
    vocabulary, codes = np.unique(codes[known], return_inverse=True)
    sentence = sentence[known]

    telling = np.bincount(sentence, minlength=len(lengths)) > 0
    theta = np.zeros(len(vocabulary) + 2)
    theta[-2:] = -2.0, np.log(share)  # bias; logarithm of the leak
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, (ROUNDS if toxic.any() else 0) + 1):
        z = np.bincount(sentence, theta[codes], len(lengths)) + theta[-2]
        total = np.exp(theta[-1]) + np.bincount(text, _softplus(z) * telling, len(toxic))
        slope = np.where(toxic, -1 / np.expm1(np.clip(total, 1e-9, 50)), 1.0)
        by_sentence = telling * slope[text] / (1 + np.exp(-np.clip(z, -50, 50)))
        grad = np.concatenate([np.bincount(codes, by_sentence[sentence], len(vocabulary)), [by_sentence.sum(), slope.sum() * np.exp(theta[-1])]])
        grad = grad / len(toxic) + 1e-5 * np.append(theta[:-2], [0, 0])
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        theta -= 0.15 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-6)
    weights = np.zeros(FEATURES, np.float32)
    weights[vocabulary] = theta[:-2]
    return ToxicityModel(weights, float(theta[-2]), float(np.exp(theta[-1])))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Score every document's text and locate its offending sentences.

    Returns doc_id, score, predicted (score of at least `threshold`) and offending: start and end
    byte and score of each sentence whose own score is at least one half. Texts without words, null
    included, have the leak's score and no offending sentence.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.blocks(batches):
            codes, words, texts, starts, ends = sentences(batch["text"])
            weights = model.weights[codes].astype(np.float64)
            z = np.where(tb.group_sums(weights != 0, words) > 0, tb.group_sums(weights, words) + model.bias, -np.inf)
            scores = -np.expm1(-model.leak - tb.group_sums(_softplus(z), texts))
            bad = np.flatnonzero(z >= 0)
            parts = [pa.array(starts[bad], pa.int32()), pa.array(ends[bad], pa.int32()), pa.array(1 / (1 + np.exp(-z[bad])), pa.float64())]
            offending = pa.ListArray.from_arrays(pa.array(np.searchsorted(bad, texts), pa.int32()), pa.StructArray.from_arrays(parts, ["start", "end", "score"]))
            columns = [batch["doc_id"], pa.array(scores), pa.array((scores >= threshold).astype(np.int32)), offending]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "predicted", "offending"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(score, "doc_id long, score double, predicted int, offending array<struct<start: int, end: int, score: double>>")
