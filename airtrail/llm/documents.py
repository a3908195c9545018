"""One row for each document, so that results can be joined on doc_id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.llm.stored import stored

BATCH_BYTES = 8 << 20
_GIVEN = 1 << 62


def bound_batches(spark: SparkSession) -> None:
    """From now on, hand rows to Python functions in batches of about 8 MB at most.

    Texts and packed arrays make large rows. With Spark's default of 64 MB, copies of one batch on both sides
    of each running task take a good part of a small executor.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The documents with one row for each, and an id in every row.

    Rows with the same id and text are one document, whose other columns come from the least row.
    A text without an id gets one of 2**62 or more, made from a hash of the text, so it comes after
    documents with ordinary ids. So do all texts but one of those that share an id; their hash
    includes that id. Only rows without an id or with a repeated one are rewritten.
    """
    repeated = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id")
    if repeated.isEmpty():
        return docs
    repeated = stored(repeated, "repeated-ids")
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    again = docs.join(repeated, docs["doc_id"].eqNullSafe(repeated["doc_id"]), "left_semi")
    again = again.groupBy("doc_id", "text").agg(F.min(F.struct(F.lit(0).alias("_"), *rest)).alias("rest"))
    again = stored(again.withColumn("given", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(_GIVEN)), "repeated-documents")
    first = again.where("doc_id is not null").groupBy("doc_id").agg(F.min("given").alias("first"))
    again = again.join(first, "doc_id", "left")
    own = F.when(F.col("given") == F.col("first"), F.col("doc_id")).otherwise(F.col("given"))
    again = again.select(own.alias("doc_id"), "text", *(F.col("rest")[c].alias(c) for c in rest)).select(docs.columns)
    return docs.join(repeated, "doc_id", "left_anti").where("doc_id is not null").union(again)
