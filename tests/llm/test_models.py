"""Trained operators: held-out accuracy on the tables, defined results on odd rows."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airtrail.llm import classlm, jobs, languages, toxicity

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def test_languages_of_held_out_documents(spark, sf001):
    named = jobs.document_languages(spark, sf001).where("held_out").join(jobs.read_table(spark, sf001, "documents"), "doc_id")
    assert named.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_texts(docs, no_docs, texts):
    found = {r["doc_id"]: r for r in languages.identify_languages(docs, languages.fit_languages(docs)).collect()}
    for i, text in texts.items():
        lettered = any(c.isalpha() for c in text or "")
        assert found[i]["lang_pred"] == ("en" if lettered else "und") and 0 <= found[i]["score"] <= 1
    unlearned = languages.identify_languages(docs, languages.fit_languages(no_docs))
    assert {r["lang_pred"] for r in unlearned.collect()} == {"und"}


def test_toxic_sentences_are_learned_from_document_labels(spark):
    # Made-up labels: "vile" marks a toxic document; one label in twenty is noise.
    rows = [(i, f"Calm word{i % 11} here. {'So vile a' if i % 4 == 0 else 'So kind a'} thing{i % 7}! Bye.", int((i % 4 == 0) != (i % 20 == 1))) for i in range(600)]
    model = toxicity.fit_toxicity(spark.createDataFrame([*rows, (900, None, 0), (901, "x", None)], "doc_id long, text string, toxic int"))
    cases = [(1, "Fine day. You vile thing! Bye."), (2, "Fine day. Bye."), (3, ""), (4, None), (5, "Fine. " * 3000)]
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(spark.createDataFrame(cases, "doc_id long, text string"), model).collect()}
    assert [found[i]["predicted"] for i in range(1, 6)] == [1, 0, 0, 0, 0]
    (place,) = found[1]["offending"]
    assert cases[0][1][place["start"] : place["end"]] == "You vile thing"


def test_class_model_beats_single_words_and_counts_exactly(docs, texts, monkeypatch):
    monkeypatch.setattr(classlm, "SENT_WORDS", 40)  # the other words are joined
    learned = docs.withColumn("learn", F.col("doc_id") % 5 != 1)
    found = {r["doc_id"]: r for r in classlm.score_texts(docs, classlm.fit_classes(learned)).collect()}
    tokens = {i: [*re.findall(r"[^ \t-\r]+", (t or "").translate(LOWER)), None] for i, t in texts.items()}
    counts = Counter(w for i, words in tokens.items() if i % 5 != 1 for w in words)
    total = math.log10(counts.total() + 0.5 * (len(counts) + 1))
    for i, words in tokens.items():
        assert found[i]["base_score"] == pytest.approx(sum(math.log10(counts[w] + 0.5) - total for w in words))
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
    assert sum(r["score"] for r in found.values()) > sum(r["base_score"] for r in found.values())


def test_rare_words_have_learned_classes_too(spark, monkeypatch):
    # Made-up language: words with "n" and "v" take turns, and all end alike. Those from 256 on are rare.
    often = [(i, " ".join(f"n{(i * k) % 256}ab v{(i + 5 * k) % 256}ab" for k in range(1, 9))) for i in range(1024)]
    rare = [(2000 + i, f"v{i}ab n{256 + i % 40}ab v{i + 3}ab n{i}ab v{256 + i % 40}ab n{i + 9}ab") for i in range(240)]
    learned = spark.createDataFrame([(*row, True) for row in often + rare], "doc_id long, text string, learn boolean")
    cases = spark.createDataFrame([(1, "n256ab v257ab n258ab v259ab"), (2, "n256ab n258ab v257ab v259ab")], "doc_id long, text string")
    scores = []
    for sent in (classlm.SENT_WORDS, 100):  # first all words are sent to the tasks, then the rare ones are joined
        monkeypatch.setattr(classlm, "SENT_WORDS", sent)
        scores.append({r["doc_id"]: r["score"] for r in classlm.score_texts(cases, classlm.fit_classes(learned)).collect()})
    assert scores[0][1] > scores[0][2] + 1
    assert scores[1] == pytest.approx(scores[0])


def test_held_out_words_get_no_class_of_their_own(spark):
    rows = [(i, "seen often here", True) for i in range(9)] + [(9, "unseen " * 99, False)]
    model = classlm.fit_classes(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"))
    assert len(model.top) == 3


def test_models_of_empty_tables(docs, no_docs):
    empty = no_docs.withColumn("learn", F.lit(True))
    scores = classlm.score_texts(docs, classlm.fit_classes(empty)).collect()
    assert all(math.isfinite(r["score"]) and r["n_known"] == 0 for r in scores)
    model = toxicity.fit_toxicity(no_docs.withColumn("toxic", F.lit(1)))
    assert {r["predicted"] for r in toxicity.score_toxicity(docs, model).collect()} == {0}
