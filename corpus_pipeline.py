"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the stage before it kept and returns the same columns; the last
returns the places of their tokens. `run` writes every stage's result under the shared checkpoint
folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.llm.decontamination import find_contamination
from airtrail.llm.documents import distinct_documents
from airtrail.llm.jaccard import similar_groups
from airtrail.llm.jobs import read_table
from airtrail.llm.languages import SAMPLE, fit_languages, identify_languages
from airtrail.llm.packing import pack_documents
from airtrail.llm.repeats import remove_repeats
from airtrail.llm.stored import stored

#: From this confidence on, a predicted language counts more than the stated one.
SURE = 0.9


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and those surely written in another language than `lang` says.

    A document that states no language stays, and so does every one with a letter if none does. Each
    half of the documents is judged by what the other half taught, so no wrong `lang` vouches for itself,
    and a language that the other half doesn't hold is not contradicted.
    The result has one row for each document, as the later stages join on doc_id.
    """
    docs = distinct_documents(docs)
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2))

    def judged(own: int) -> DataFrame:
        rows = docs.where((half == own) & F.col("text").rlike(r"\p{L}")).select("text", F.struct("*").alias("row"))
        model = fit_languages(docs.where(half != own), SAMPLE // 2)
        named = identify_languages(rows, model, carry=("row",))
        mislabelled = F.col("row.lang").isin(model.languages) & (F.col("lang_pred") != F.col("row.lang")) & (F.col("score") >= SURE)
        return named.where(~F.coalesce(mislabelled, F.lit(False))).select("row.*")

    return judged(0).union(judged(1))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    heads = similar_groups(docs, words=5, percent=80).where("doc_id = component_id")
    return docs.join(heads.select("doc_id"), "doc_id", "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document holds; every document stays."""
    kept = remove_repeats(docs, as_text=True).select("doc_id", F.col("kept").alias("text"), F.char_length("kept").cast("long").alias("n_chars"))
    rest = docs.drop("text", "n_chars")
    return rest.join(kept, "doc_id").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more also stands in the benchmark."""
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(found.where("not contaminated").select("doc_id"), "doc_id", "left_semi")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1024."""
    return pack_documents(docs)


STAGES = [
    ("languages", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
