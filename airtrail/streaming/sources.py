"""Streaming reads of the input tables and checkpointed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def stream_path(tables_dir: str, name: str) -> str:
    """A path that matches table ``name`` whether it is one file or a folder.

    The file stream source needs a folder or a glob; bracketing the first
    letter makes a glob that matches exactly the table's own name.
    """
    return f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of an input table as they arrive, with its declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(tables_dir, name))


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, raising its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
