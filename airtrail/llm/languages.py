"""Language identification: first the family, then the language within it.

One linear support vector machine per family separates it from all others; within the best family,
one machine for each two languages casts a vote. Features are square roots of byte-trigram shares,
so texts of any length have the same norm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtrail.llm import textblocks as tb

#: Languages by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru pl cs uk bg sk sr hr sl mk be bs",
    "baltic": "lt lv",
    "celtic": "ga cy gd br",
    "uralic": "fi hu et",
    "turkic": "tr az kk uz ky tk",
    "indo-aryan": "hi bn ur mr ne pa gu",
    "dravidian": "ta te kn ml",
    "semitic": "ar he am mt",
    "austronesian": "id ms tl jv",
}
UNDETERMINED = "und"
FEATURES = 4096
SAMPLE = 6000
ROUNDS = 200


@dataclass
class LanguageModel:
    """Weights by feature and machine (the last row is the bias), and what each machine separates."""

    languages: list[str]
    families: list[list[int]]
    pairs: list[tuple[int, int]]
    weights: np.ndarray


def features(texts: pa.Array) -> np.ndarray:
    """A row of trigram features for each text."""
    data, offsets = tb.utf8(texts)
    low = np.concatenate([tb.LOWER[data], np.zeros(2, np.uint8)]).astype(np.uint32)
    code = (low[:-2] * np.uint32(0x9E3779B1) + low[1:-1] * np.uint32(0x85EBCA6B) + low[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(20)
    counts = np.bincount(tb.owners(offsets) * FEATURES + code, minlength=len(texts) * FEATURES).reshape(-1, FEATURES)
    return np.sqrt(counts / np.maximum(np.diff(offsets), 1)[:, None]).astype(np.float32)


def fit_machine(x: np.ndarray, positive: np.ndarray, rounds: int = ROUNDS, decay: float = 1e-4) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, both classes weighted alike."""
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(rounds):
        miss = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead + 0.25 * (2 * (share * y * miss) @ x - decay * ahead)
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from documents with text and lang; rows without either are skipped.

    At most about `sample` documents are used, as many of each language if there are enough; a
    hash of doc_id picks them, so the choice doesn't depend on how rows are stored.
    """
    docs = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], [], [], np.zeros((FEATURES + 1, 0), np.float32))
    share = F.lit(0.0)
    for language, n in counts.items():
        share = F.when(F.col("lang") == language, min(1.0, sample / len(counts) / n)).otherwise(share)
    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_blocks(batches):
            rows = [x.astype(np.float16).tobytes() for x in features(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(rows, pa.binary())], names=["lang", "x"])

    found = picked.mapInArrow(read, "lang string, x binary").toArrow()
    x = np.frombuffer(b"".join(found["x"].to_pylist()), np.float16).reshape(-1, FEATURES).astype(np.float32)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.array([languages.index(v) for v in found["lang"].to_pylist()], np.int64)
    named = {language: family for family, listed in FAMILIES.items() for language in listed.split()}
    of = [named.get(language, language) for language in languages]
    families = [[k for k, f in enumerate(of) if f == family] for family in sorted(set(of))]
    machines = [fit_machine(x, np.isin(y, own)) for own in families]
    pairs = [pair for own in families for pair in combinations(own, 2)]
    for a, b in pairs:
        both = (y == a) | (y == b)
        machines.append(fit_machine(x[both], y[both] == a))
    return LanguageModel(languages, families, pairs, np.stack(machines, 1))


def small_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """Blocks of bounded bytes and rows, as each row gets a dense vector."""
    for batch in tb.blocks(batches, column):
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def predict(model: LanguageModel, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the language of each feature row, and a confidence between 0 and 1."""
    margins = x @ model.weights[:-1] + model.weights[-1]
    sure = 1 / (1 + np.exp(-4 * np.clip(margins, -20, 20)))
    family = margins[:, : len(model.families)].argmax(1)
    votes = np.zeros((len(x), len(model.languages)))
    for k, own in enumerate(model.families):
        votes[np.ix_(family == k, own)] = 1e-9
    for k, (a, b) in enumerate(model.pairs, len(model.families)):
        inside = votes[:, a] > 0
        votes[inside, a] += sure[inside, k] + (sure[inside, k] > 0.5)
        votes[inside, b] += 1 - sure[inside, k] + (sure[inside, k] <= 0.5)
    best = votes.argmax(1)
    score = sure[np.arange(len(x)), family]
    for k, (a, b) in enumerate(model.pairs, len(model.families)):
        score = np.where(best == a, np.minimum(score, sure[:, k]), np.where(best == b, np.minimum(score, 1 - sure[:, k]), score))
    return best, score


def identify_languages(docs: DataFrame, model: LanguageModel, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `carry` of every document with lang_pred and score, from its text alone.

    A null text, and one without any letter, is "und" with score 0; so is every text if nothing
    was learned. The carried columns can't be named like the new ones.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_blocks(batches, "_text"):
            if model.languages:
                best, score = predict(model, features(batch["_text"]))
            else:
                best, score = np.zeros(batch.num_rows, int), np.zeros(batch.num_rows)
            read = batch["_lettered"].to_numpy(zero_copy_only=False) & bool(model.languages)
            names = np.where(read, np.array([*model.languages, UNDETERMINED], object)[best], UNDETERMINED)
            columns = [*(batch[c] for c in carry), pa.array(names, pa.string()), pa.array(np.where(read, score, 0.0), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*carry, "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_lettered")
    schema = T.StructType([*(docs.schema[c] for c in carry), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.select(*carry, F.coalesce("text", F.lit("")).alias("_text"), lettered).mapInArrow(identify, schema)
