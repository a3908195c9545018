"""Readers for the input tables, each with its declared schema.

A table named ``name`` lives at ``<tables_dir>/<name>.parquet`` (a file or a
folder of files). Schemas are declared rather than inferred, so a drifting
file fails the read instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtrail import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_position_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "position_polls", schemas.POSITION_POLLS)


def read_weather_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_polls", schemas.WEATHER_POLLS)


def read_zone_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zone_boxes", schemas.ZONE_BOXES)


def read_airline_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "airline_codes", schemas.AIRLINE_CODES)


def with_file_position(df: DataFrame) -> DataFrame:
    """Rows of a file-based scan with their file (``_file``) and position in it (``_row``, from 0)."""
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def with_arrival_rank(df: DataFrame, rank_col: str = "arrival_rank") -> DataFrame:
    """Number rows of a file-based scan in arrival order, from 0.

    Arrival order is: files by full path, then row position within the file.
    Each row's rank is its file's offset (rows in all earlier files) plus its
    row index, so only the small per-file count table is ordered globally;
    the rows themselves are never sorted or gathered into one task.
    """
    located = with_file_position(df)
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    by_path = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        "_file", F.coalesce(F.sum("_rows").over(by_path), F.lit(0)).alias("_offset")
    )
    return (
        located.join(offsets, "_file")
        .withColumn(rank_col, (F.col("_offset") + F.col("_row")).cast("long"))
        .drop("_offset", "_row")
    )
