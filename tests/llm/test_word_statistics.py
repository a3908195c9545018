"""Resampling, collocations and repeated word windows, against brute-force versions on small rows."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtrail.llm import collocations, resampling, superkmers

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def runs(words, longest, shortest=1):
    return [" ".join(words[k : k + n]) for n in range(shortest, longest + 1) for k in range(len(words) - n + 1)]


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def drawn_by_hand(texts, target, percent, least_words, longest, buckets):
    raw, aim = (Counter(zlib.crc32(r.encode()) % buckets for t in x for r in runs(plain_words(t), longest)) for x in (texts.values(), target))
    ratio = lambda b: (aim[b] + 1) * (raw.total() + buckets) / ((raw[b] + 1) * (aim.total() + buckets))
    found = {}
    for i, text in texts.items():
        own = runs(plain_words(text), longest)
        weight = sum(math.floor(1000 * math.log(ratio(zlib.crc32(r.encode()) % buckets))) for r in own) // max(len(own), 1)
        chance = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        found[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log(chance)))]
    fit = sorted((i for i, t in texts.items() if len(plain_words(t)) >= least_words), key=lambda i: (-found[i][2], i))
    ranks = {i: k + 1 for k, i in enumerate(fit[: percent * len(fit) // 100])}
    return {i: (*row, ranks.get(i)) for i, row in found.items()}


@pytest.mark.parametrize(("longest", "buckets"), [(1, 10_000), (3, 97)])
def test_resampling_equals_counting_by_hand(spark, docs, texts, no_docs, longest, buckets):
    target = [texts[3], texts[6], texts[6], None, "", "line one\nline two\n\nthree"]
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resample(docs, aim, percent=30, least_words=5, longest=longest, buckets=buckets)
    want = drawn_by_hand(texts, target, 30, 5, longest, buckets)
    assert {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in found.collect()} == want
    assert resampling.resample(no_docs, aim).count() == 0
    assert {r["weight"] for r in resampling.resample(docs, aim.limit(0), longest=longest).where("n_features = 0").collect()} == {0}


def test_runs_across_lines_are_counted_once(spark):
    lines = ["a b\nc\n\nd e", "a b", "\n", None, "a b\nc"]
    found = resampling.count_runs(spark.createDataFrame([(t,) for t in lines], "text string"), longest=3, buckets=1 << 30)
    want = Counter(zlib.crc32(r.encode()) % (1 << 30) for t in lines for r in runs(plain_words(t), 3))
    assert {r["bucket"]: r["n"] for r in found.collect()} == want


def test_equal_scores_go_to_the_smaller_id(spark):
    rows = [(i, 30, 30, 0, 5 - i % 2) for i in range(20)] + [(50, 3, 3, 0, 99)]
    scored = spark.createDataFrame(rows, "doc_id long, n_words long, n_features long, weight long, score long")
    found = {r["doc_id"]: r["rank"] for r in resampling.draw(scored, 60, 20).collect()}
    assert [i for i in sorted(found, key=lambda i: found[i] or 99) if found[i]] == [*range(0, 20, 2), 1, 3]


def collocations_by_hand(rows, longest, least, percent, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n\v\f\r]", (text or "").translate(LOWER)):
            own = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(own)
            counts[lang or "und"].update(runs(own, longest))
    found = []
    for lang, n in counts.items():
        scored = []
        for phrase in (p for p in n if " " in p and n[p] >= least):
            own, a = phrase.split(" "), n[phrase]
            cuts = [(n[" ".join(own[:k])], n[" ".join(own[k:])]) for k in range(1, len(own))]
            score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            if not any(100 * n[p] >= percent * a and len(p.split(" ")) > len(own) and f" {phrase} " in f" {p} " for p in n if n[p] >= least):
                scored.append((-score, -a, phrase.encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top]):
            found.append((lang, rank + 1, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(found)


@pytest.mark.parametrize(("longest", "percent"), [(3, 50), (4, 80), (2, 50)])
def test_collocations_equal_counting_by_hand(docs, texts, no_docs, monkeypatch, longest, percent):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(collocations, "BUCKET_BYTES", 5000)
    rows = [(t, None if i % 7 == 0 else "en") for i, t in texts.items()]
    found = collocations.mine_collocations(docs, longest, least=3, percent=percent, top=60)
    want = collocations_by_hand(rows, longest, 3, percent, 60)
    assert sorted(map(tuple, found.collect())) == want and {row[0] for row in want} == {"en", "und"}
    assert collocations.mine_collocations(no_docs).count() == 0


def test_frequent_names_survive_any_order_of_merging():
    random = np.random.default_rng(3)
    values = np.concatenate([np.repeat(np.arange(20), 30), np.arange(100, 4000)]).astype(np.uint32)
    for _ in range(20):
        summary = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        for part in np.array_split(random.permutation(values), 9):
            summary = collocations.merged(summary, *np.unique(part, return_counts=True), capacity=len(values) // 30 + 1)
        assert set(range(20)) <= set(summary[0].tolist()) and len(summary[0]) <= len(values) // 30 + 1


@pytest.mark.parametrize(("length", "common"), [(50, superkmers.COMMON), (5, superkmers.COMMON), (12, 1), (12, 3)])
def test_repeated_windows_go_from_later_documents(docs, texts, no_docs, monkeypatch, length, common):
    monkeypatch.setattr(superkmers, "COMMON", common)
    monkeypatch.setattr(superkmers, "BUCKET_BYTES", 3000)
    monkeypatch.setattr(superkmers, "BLOCK", 2000)
    found, earlier = {r["doc_id"]: r for r in superkmers.remove_repeated_words(docs, length).collect()}, set()
    for i in sorted(texts):
        words = re.findall(r"[^ \t-\r]+", texts[i] or "")
        windows = [tuple(words[k : k + length]) for k in range(len(words) - length + 1)]
        gone = {k + j for k, window in enumerate(windows) if window in earlier for j in range(length)}
        earlier.update(windows)
        assert tuple(found[i])[1:] == (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert superkmers.remove_repeated_words(no_docs).count() == 0


def test_a_text_of_many_blocks_and_repeated_rows(spark):
    # Made-up text of over a megabyte, whose end another document repeats.
    long = " ".join(f"w{k * 7919 % 100_003}" for k in range(200_000))
    rows = [(1, long), (2, long[-4000:]), (2, long[-4000:]), (None, long[:900]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = superkmers.remove_repeated_words(docs).collect()
    assert len(found) == 4 and {r["doc_id"]: r["n_removed"] for r in found}[1] == 0
    assert sorted(r["n_words"] - r["n_removed"] for r in found)[:3] == [0, 1, 1]
    drawn = resampling.resample(docs, docs.select("text"), percent=100)
    assert sorted(r["rank"] or 0 for r in drawn.collect()) == [0, 1, 2, 3]
    assert drawn.agg(F.max("n_words")).first()[0] == 200_000
    assert collocations.mine_collocations(docs.withColumn("lang", F.lit(None).cast("string")), least=2).count() > 0
