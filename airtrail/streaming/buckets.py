"""Stored folders partitioned by a hash bucket, of which single buckets are replaced."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

#: Adaptive execution splits buckets that grow large, so the number only has to keep files from becoming tiny.
BUCKETS = 16
_BUCKET_ONLY = StructType([StructField("bucket", IntegerType(), True)])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, on whatever file system it is."""
    try:
        spark.read.schema(_BUCKET_ONLY).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def bucket_of(*columns: str, buckets: int = BUCKETS):
    """Stable hash bucket of the given columns (NULL hashes as a value)."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")


def clustered_by_bucket(df: DataFrame, *outer: str) -> DataFrame:
    """Cluster rows by bucket before a bucket-partitioned write.

    Without it every task writes a file into every bucket it holds rows of,
    and the file count grows with tasks x buckets. The rebalance hint clusters
    like ``repartition("bucket")``, but adaptive execution may split an
    oversized bucket (a hot aircraft address) across several tasks and files
    instead of writing it from one task.
    """
    return df.hint("rebalance", *outer, "bucket")


def write_bucketed(df: DataFrame, path: str, *outer: str) -> None:
    """Replace the given buckets of ``path`` (within the ``outer`` columns, if any) and leave the others untouched."""
    (
        clustered_by_bucket(df, *outer)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*outer, "bucket")
        .parquet(path)
    )
