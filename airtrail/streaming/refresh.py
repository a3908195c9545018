"""Stored tables kept equal to the batch transform while both feeds arrive.

Each feed is read as a stream, and every micro-batch is written under its own
batch folder (overwritten if the batch is retried, so a restart never lands a
row twice) before the stored tables are brought up to date.

* ``refresh_visits`` keeps visits by load day and a hash bucket of icao24, and
  rewrites them from the first day that got pings.
* ``refresh_visit_facts`` and ``refresh_hourly_traffic`` also keep facts and
  hourly partial sums, partitioned by the same bucket. Visits with the same
  number compete for one fact however far apart their days are, so facts are
  rebuilt from all stored visits of a bucket. A batch of pings touches only
  the buckets of the aircraft in it. A batch of readings touches only the
  buckets of visits that start between the old neighbours of a new reading
  (``reading_reach``); any other visit keeps its nearest reading. The hourly
  mart is re-summed from the per-bucket partial sums, whose size follows
  buckets x zones x hours, not visits.

Buckets never empty out: pings are only added, and an aircraft with a ping
always has at least one visit and one fact. Rewriting a bucket with dynamic
partition overwrite therefore never leaves stale rows behind.
"""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtrail import schemas
from airtrail.operators import airlines as airline_ops
from airtrail.operators import marts, weather
from airtrail.operators.staging import stage_pings, stage_readings
from airtrail.session import new_work_dir, use_utc
from airtrail.sources import tables
from airtrail.sources.catalog import publish_table
from airtrail.sources.landing import parse_responses, tag_weather_responses
from airtrail.streaming.buckets import BUCKETS, bucket_of, path_exists, write_bucketed
from airtrail.streaming.sources import read_stream, run_available
from airtrail.streaming.visit_store import VisitStore

STOP_CHECK_SECONDS = 2


class FactStore:
    """Readings, visits, facts and hourly partials under one root.

    Facts and partials are partitioned by ``bucket``, a hash of icao24; visits
    also by day. Readings are kept whole per batch (one per zone and poll).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        zones: DataFrame,
        lookup: DataFrame,
        buckets: int,
        keep_hourly: bool = True,
    ):
        self.spark = spark
        self.root = root
        self.zones = zones
        self.lookup = lookup
        self.buckets = buckets
        self.keep_hourly = keep_hourly
        self.visit_store = VisitStore(spark, root, buckets)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def readings(self, except_batch: int | None = None) -> DataFrame:
        """Stored readings, optionally without those of one batch."""
        path = self.path("readings")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schemas.READINGS)
        stored = self.spark.read.parquet(path)
        if except_batch is not None:
            stored = stored.where(F.col("batch") != except_batch)
        return stored.select(*schemas.READINGS.names)

    def add_pings(self, batch: DataFrame, batch_id: int) -> None:
        self.rebuild(self.visit_store.add(stage_pings(parse_responses(batch)), batch_id))

    def add_readings(self, batch: DataFrame, batch_id: int) -> None:
        batch_path = f"{self.path('readings')}/batch={batch_id}"
        old = self.readings(except_batch=batch_id)
        new = stage_readings(parse_responses(tag_weather_responses(batch, self.zones)))
        new.write.mode("overwrite").parquet(batch_path)
        new = self.spark.read.parquet(batch_path)
        if not path_exists(self.spark, self.visit_store.days_path):
            return
        moved = weather.visits_in_reach(self.visit_store.visits(), weather.reading_reach(new, old))
        touched = moved.select(bucket_of("icao24", buckets=self.buckets)).distinct()
        self.rebuild([row[0] for row in touched.collect()])

    def rebuild(self, touched: list[int]) -> None:
        """Recompute facts and hourly partials of the ``touched`` buckets."""
        if not touched:
            return
        in_touched = F.col("bucket").isin(touched)
        visits = self.visit_store.visits(touched)
        kept = weather.keep_closest_visit(weather.attach_nearest_weather(visits, self.readings()))
        facts = airline_ops.attach_airline(kept, self.lookup).withColumn(
            "bucket", bucket_of("icao24", buckets=self.buckets)
        )
        write_bucketed(facts, self.path("visit_facts"))
        if self.keep_hourly:
            facts = self.spark.read.parquet(self.path("visit_facts")).where(in_touched)
            write_bucketed(marts.hourly_traffic_partials(facts, "bucket"), self.path("hourly_partials"))

    def facts(self) -> DataFrame:
        if not path_exists(self.spark, self.path("visit_facts")):
            return self.spark.createDataFrame([], schemas.VISIT_FACTS)
        return self.spark.read.parquet(self.path("visit_facts")).select(*schemas.VISIT_FACT_COLUMNS)

    def hourly_traffic(self) -> DataFrame:
        if not path_exists(self.spark, self.path("hourly_partials")):
            return self.spark.createDataFrame([], schemas.HOURLY_TRAFFIC)
        return marts.hourly_traffic_from_partials(self.spark.read.parquet(self.path("hourly_partials")))


def _run_feeds(
    spark: SparkSession,
    tables_dir: str,
    work: str,
    on_batch: Callable[[str, DataFrame, int], None],
    feeds: tuple[str, ...],
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> None:
    """Hand every micro-batch of the feeds to ``on_batch``, one batch at a time.

    Without ``every`` each feed is drained in turn. With it, both are polled at that interval until one of
    the queries is stopped or fails; a failure stops the other and is raised.
    """
    sources = {
        "positions": ("position_polls", schemas.POSITION_POLLS),
        "weather": ("weather_polls", schemas.WEATHER_POLLS),
    }
    one_at_a_time = Lock()

    def start(feed: str) -> StreamingQuery:
        def handle(batch: DataFrame, batch_id: int) -> None:
            with one_at_a_time:
                on_batch(feed, batch, batch_id)

        stream = read_stream(spark, tables_dir, *sources[feed], max_files_per_trigger)
        writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{work}/checkpoints/{feed}")
        return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()

    if not every:
        for feed in feeds:
            run_available(start(feed))
        return
    queries = [start(feed) for feed in feeds]
    try:
        while all(query.isActive for query in queries):
            queries[0].awaitTermination(STOP_CHECK_SECONDS)
        for query in queries:
            if query.exception() is not None:
                raise query.exception()
    finally:
        for query in queries:
            query.stop()


def maintain_facts(
    spark: SparkSession,
    tables_dir: str,
    work: str,
    buckets: int = BUCKETS,
    max_files_per_trigger: int | None = None,
    keep_hourly: bool = False,
    publish: Callable[[FactStore], None] | None = None,
    every: str | None = None,
) -> FactStore:
    """Bring the fact store under ``work`` up to date, and publish it.

    A run that drains the feeds publishes once, at its end. One that follows them ``every`` so often
    publishes what is stored when it starts, and again after each micro-batch. A refused airline lookup
    fails before anything is changed.
    """
    store = FactStore(
        spark,
        work,
        tables.read_zone_boxes(spark, tables_dir),
        airline_ops.load_airlines(tables.read_airline_codes(spark, tables_dir)),
        buckets,
        keep_hourly=keep_hourly,
    )
    publish = publish or (lambda store: None)

    def on_batch(feed: str, batch: DataFrame, batch_id: int) -> None:
        (store.add_pings if feed == "positions" else store.add_readings)(batch, batch_id)
        if every:
            publish(store)

    if every:
        publish(store)
    # Weather drains first: readings that arrive before any visit rebuild
    # nothing, and the ping batches that follow already see them, so a first
    # load rebuilds each bucket once. Every batch rebuilds all it can change,
    # so the order never affects the stored result.
    _run_feeds(spark, tables_dir, work, on_batch, ("weather", "positions"), max_files_per_trigger, every)
    if not every:
        publish(store)
    return store


def refresh_hourly_traffic(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    buckets: int = BUCKETS,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep ``marts.current_hourly_traffic`` equal to the hourly mart over all arrived rows.

    The mart is re-summed from the per-bucket partials and published whole, so changed hours are
    replaced, emptied hours disappear, and readers never find it missing. With ``every``, such as
    '5 minutes', the feeds are followed until their queries are stopped.
    """
    use_utc(spark)

    def publish(store: FactStore) -> None:
        publish_table(store.hourly_traffic(), "marts", "current_hourly_traffic")

    work = work_dir or new_work_dir(spark, "refresh-hourly")
    maintain_facts(spark, tables_dir, work, buckets, max_files_per_trigger, keep_hourly=True, publish=publish, every=every)
    return spark.table("marts.current_hourly_traffic").orderBy("source_zone", "visit_hour")


def refresh_visits(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    buckets: int = BUCKETS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the visits stored under ``work_dir`` equal to build_visits over all arrived pings.

    A micro-batch rewrites no day before its first ping (see ``airtrail.streaming.visit_store``).
    """
    use_utc(spark)
    work = work_dir or new_work_dir(spark, "refresh-visits")
    store = VisitStore(spark, work, buckets)

    def on_batch(feed: str, batch: DataFrame, batch_id: int) -> None:
        store.add(stage_pings(batch), batch_id)

    _run_feeds(spark, tables_dir, work, on_batch, feeds=("positions",), max_files_per_trigger=max_files_per_trigger)
    return store.visits()


def refresh_visit_facts(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    buckets: int = BUCKETS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep ``<work>/visit_facts`` equal to the visit facts over all arrived rows.

    Each micro-batch rewrites only the icao24 buckets it can change (see the
    module docstring): new, changed and vanished facts of those aircraft are
    replaced together, and every other bucket is left untouched.
    """
    use_utc(spark)
    work = work_dir or new_work_dir(spark, "refresh-facts")
    return maintain_facts(spark, tables_dir, work, buckets, max_files_per_trigger).facts()
