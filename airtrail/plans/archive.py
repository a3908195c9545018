"""The raw history of both feeds, gathered from many small inserts into few files per day.

A day's rows are written under a new version, and readers see them once the list of days names that
version. The list is published in one step, so a reader finds each day as it was or as it is now, never
missing or doubled, also when a run fails halfway.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.plans import inputs
from airtrail.session import shared_root, use_utc
from airtrail.sources import tables
from airtrail.sources.catalog import publish_table

LAYER = "staging"
FILE_BYTES = 256 << 20


def day_volumes(polls: DataFrame, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rows, payload bytes and planned files per load date, with two sums of row hashes that tell states apart."""
    names = [F.sum(F.xxhash64(F.lit(seed), *polls.columns).cast("decimal(20,0)")).cast("string") for seed in (1, 2)]
    size = F.coalesce(F.sum(F.octet_length("raw_payload")), F.lit(0)).cast("long")
    return polls.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count("*").alias("row_count"),
        size.alias("payload_bytes"),
        F.concat_ws(" ", *names).alias("content"),
        F.greatest(F.lit(1), F.ceil(size / file_bytes)).cast("long").alias("parts"),
    )


def archive_feed(polls: DataFrame, feed: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Bring the archive ``staging.<feed>_archive`` up to ``polls`` and return its list of days.

    Only dates whose rows differ from the archived ones are written. The number of a day's files follows
    from its payload bytes. Superseded versions stay on disk for readers who are still on them.
    """
    spark = polls.sparkSession
    shared_root(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {LAYER}")
    files, days, view = (f"{LAYER}.{feed}_archive{suffix}" for suffix in ("_files", "_days", ""))
    now = day_volumes(polls, file_bytes).checkpoint()
    known = spark.table(days) if spark.catalog.tableExists(days) else None
    changed = now if known is None else now.join(known, ["load_date", "content"], "left_anti")
    same = None if known is None else known.join(now, ["load_date", "content"], "left_semi")
    columns = ", ".join([*polls.columns, "load_date"])
    open_view = f"CREATE VIEW IF NOT EXISTS {view} AS SELECT {columns} FROM {files} LEFT SEMI JOIN {days} USING (load_date, version)"
    if known is not None and changed.isEmpty() and same.count() == known.count():
        spark.sql(open_view)  # a run may have stopped between publishing its first list and this
        return known
    version = uuid.uuid4().hex
    part = F.pmod(F.xxhash64(*polls.columns), F.col("parts"))
    rows = polls.withColumn("load_date", F.to_date("loaded_at")).join(changed.select("load_date", "parts"), "load_date")
    rows = rows.select(*polls.columns, "load_date", F.lit(version).alias("version"), part.alias("part"))
    rows.repartition("load_date", "part").write.partitionBy("load_date", "version", "part").mode("append").saveAsTable(files)
    written = spark.table(files).where(F.col("version") == version).select("load_date", "part").distinct()
    listed = changed.drop("parts").join(written.groupBy("load_date").agg(F.count("*").alias("file_count")), "load_date")
    listed = listed.select("load_date", "row_count", "payload_bytes", "file_count", "content", F.lit(version).alias("version"))
    publish_table(listed if same is None else listed.unionByName(same), LAYER, f"{feed}_archive_days")
    spark.sql(open_view)
    return spark.table(days)


def compact_raw_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive both feeds and report rows, payload bytes and files per feed and load date."""
    use_utc(spark)
    feeds = {"position": inputs.position_polls(spark, tables_dir), "weather": tables.read_weather_polls(spark, tables_dir)}
    position, weather = (
        archive_feed(polls, feed).select(F.lit(feed).alias("feed"), "load_date", "row_count", "payload_bytes", "file_count")
        for feed, polls in feeds.items()
    )
    return position.union(weather)
