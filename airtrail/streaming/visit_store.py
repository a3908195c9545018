"""Visits kept up to date by load day, so that new pings leave the days before them alone.

The store holds two folders, both partitioned by load day and a hash bucket of icao24:

* ``runs``: the pings of each micro-batch, combined to runs. A batch that is retried replaces its own.
* ``visit_days``: the part of each visit that lies in one day, with its visit number.

New pings can change visits from their first day on: they extend or join visits, and shift later numbers.
Those days are numbered again from their runs, in the buckets that got pings. Of the days before, only the
last ping time and the largest visit number of each aircraft and zone are read. Since they aren't written,
a batch that failed half-way gives the same result when it is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail import schemas
from airtrail.operators import sessions
from airtrail.streaming.buckets import BUCKETS, bucket_of, clustered_by_bucket, path_exists, write_bucketed


class VisitStore:
    """Visits over all pings added so far, under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.runs_path = f"{root}/runs"
        self.days_path = f"{root}/visit_days"
        self.buckets = buckets

    def add(self, pings: DataFrame, batch_id: int) -> list[int]:
        """Take in the pings of a micro-batch and return the buckets whose visits may have changed."""
        batch_path = f"{self.runs_path}/batch={batch_id}"
        runs = sessions.day_runs(pings).withColumn("bucket", bucket_of("icao24", buckets=self.buckets))
        clustered_by_bucket(runs, "load_day").write.mode("overwrite").partitionBy("load_day", "bucket").parquet(batch_path)
        added = self.spark.read.schema(schemas.PING_RUNS).parquet(batch_path)
        first_days = added.groupBy("bucket").agg(F.min("load_day")).collect()
        if first_days:
            self._number_again([bucket for bucket, _ in first_days], min(day for _, day in first_days))
        return [bucket for bucket, _ in first_days]

    def _number_again(self, touched: list[int], first_day) -> None:
        in_touched = F.col("bucket").isin(touched)
        runs = self.spark.read.schema(schemas.PING_RUNS).parquet(self.runs_path)
        changed = runs.where(in_touched & (F.col("load_day") >= first_day))
        earlier = self._days().where(in_touched & (F.col("load_day") < first_day))
        parts = sessions.number_runs(changed, earlier=earlier).groupBy(
            "icao24", "callsign", "origin_country", "source_zone", "visit_id", "load_day", "bucket"
        ).agg(F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"), F.sum("ping_count").alias("ping_count"))
        write_bucketed(parts, self.days_path, "load_day")

    def _days(self) -> DataFrame:
        if not path_exists(self.spark, self.days_path):
            return self.spark.createDataFrame([], schemas.VISIT_DAYS)
        return self.spark.read.schema(schemas.VISIT_DAYS).parquet(self.days_path)

    def visits(self, buckets: list[int] | None = None) -> DataFrame:
        """Whole visits, of all buckets or the given ones."""
        days = self._days()
        return sessions.whole_visits(days if buckets is None else days.where(F.col("bucket").isin(buckets)))
