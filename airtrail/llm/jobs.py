"""Corpus jobs, each a function of (session, folder of input tables) over all of `documents`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.llm import (
    classlm,
    collocations,
    decontamination,
    fingerprints,
    jaccard,
    languages,
    packing,
    repeats,
    resampling,
    superkmers,
    tokencounts,
    tokenfiles,
    toxicity,
)
from airtrail.llm.documents import distinct_documents


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table `documents` with one row for each document."""
    return distinct_documents(read_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint, and its likeness to an edited copy and to the next document."""
    return fingerprints.fingerprint_documents(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 1024 tokens."""
    return packing.pack_documents(read_documents(spark, tables_dir))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, and whether it is over 2048."""
    return tokencounts.count_tokens(read_documents(spark, tables_dir))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum, read back from compressed token files."""
    return tokenfiles.round_trip(read_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of texts that share nine tenths of their three-word shingles."""
    return jaccard.similar_groups(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes that an earlier one holds."""
    kept = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words that also stand in a benchmark item, and whether they contaminate it."""
    found = decontamination.find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated"
    )


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from the checksum of its id written as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents is held out from learning."""
    docs = read_documents(spark, tables_dir)
    model = languages.fit_languages(docs.where(fold("doc_id", 4) != 2))
    return languages.identify_languages(docs, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity and offending sentences; a third of the labels is held out from learning."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.join(labels.where(fold("doc_id", 3) != 1), "doc_id"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted", "offending")


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability under a class-based model; a fifth of the documents is held out."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text", (fold("doc_id", 5) != 1).alias("learn"))
    model = classlm.fit_classes(docs)
    scored = classlm.score_texts(docs, model)
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def drawn_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of all documents, drawn so that their words look most like the benchmark's."""
    drawn = resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def collocations_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2000 phrases of two or three words that stand together most surely."""
    return collocations.mine_collocations(read_table(spark, tables_dir, "documents"))


def repeated_word_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50 words in a row that an earlier one holds."""
    kept = superkmers.remove_repeated_words(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
