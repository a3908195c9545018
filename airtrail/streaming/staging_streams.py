"""Streaming landing and staging with checkpointed file sinks.

Each query appends to a Parquet sink whose commit log, together with the
checkpoint's offset log, makes every input row land exactly once across stops
and restarts. Late rows are accepted: there is no load-time mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtrail import schemas
from airtrail.functions.timeutil import from_instant, to_instant
from airtrail.operators.staging import payload_variant, stage_pings, stage_readings, state_count
from airtrail.session import new_work_dir, use_utc
from airtrail.sources import tables
from airtrail.sources.landing import land_positions, land_weather, parse_responses
from airtrail.streaming.sources import read_stream, run_available


def start_file_sink(
    stream: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True,
    processing_time: str = "15 minutes",
) -> StreamingQuery:
    """Start an append query into a Parquet sink.

    ``available_now`` drains what has arrived and stops (a scheduled run);
    otherwise the query polls every ``processing_time``, the feed's interval.
    """
    writer = stream.writeStream.format("parquet").option("path", sink_path).option(
        "checkpointLocation", checkpoint_path
    ).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def ping_stream(raw_stream: DataFrame) -> DataFrame:
    """Stream of pings staged from a stream of raw position rows."""
    return stage_pings(raw_stream)


def reading_stream(raw_weather_stream: DataFrame, zones: DataFrame) -> DataFrame:
    """Stream of readings, tagging untagged rows through a static zone table."""
    return stage_readings(raw_weather_stream, zones)


def landed_stream(raw_stream: DataFrame) -> DataFrame:
    """Stream of landed raw rows with the payload parsed to a variant."""
    return parse_responses(raw_stream)


def _run_to_sink(spark: SparkSession, stream: DataFrame, job: str) -> DataFrame:
    work = new_work_dir(spark, job)
    run_available(start_file_sink(stream, f"{work}/sink", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/sink")


def stream_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage position snapshots as a stream into a checkpointed pings sink; return its content."""
    use_utc(spark)
    raw = read_stream(spark, tables_dir, "position_polls", schemas.POSITION_POLLS)
    return _run_to_sink(spark, ping_stream(raw), "stream-pings")


def stream_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage weather snapshots as a stream into a checkpointed readings sink; return its content."""
    use_utc(spark)
    raw = read_stream(spark, tables_dir, "weather_polls", schemas.WEATHER_POLLS)
    return _run_to_sink(spark, reading_stream(raw, tables.read_zone_boxes(spark, tables_dir)), "stream-readings")


def stream_land_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land position responses as a stream into the raw position table; return its content."""
    use_utc(spark)
    raw = read_stream(spark, tables_dir, "position_polls", schemas.POSITION_POLLS)
    return _run_to_sink(spark, landed_stream(raw), "stream-land-positions")


def land_position_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land position responses into an empty raw table in one batch load; return the table."""
    use_utc(spark)
    target = f"{new_work_dir(spark, 'land-positions')}/raw_positions"
    land_positions(tables.read_position_polls(spark, tables_dir), target)
    return spark.read.parquet(target)


def land_weather_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag and land weather responses into an empty raw table in one batch load; return the table."""
    use_utc(spark)
    target = f"{new_work_dir(spark, 'land-weather')}/raw_weather"
    land_weather(tables.read_weather_polls(spark, tables_dir), tables.read_zone_boxes(spark, tables_dir), target)
    return spark.read.parquet(target)


def hourly_ping_counts(raw_stream: DataFrame, lateness: str = "48 hours") -> DataFrame:
    """Raw snapshots and pings per zone in one-hour tumbling windows of load time.

    Event time is the load time; with the watermark ``lateness`` behind the
    latest load time, each window is emitted once, after it closes.
    """
    timed = raw_stream.select(
        "source_zone",
        to_instant("loaded_at").alias("_event_time"),
        state_count(payload_variant(F.col("raw_payload"))).alias("_states"),
    ).withWatermark("_event_time", lateness)
    counted = timed.groupBy("source_zone", F.window("_event_time", "1 hour").alias("_w")).agg(
        F.count(F.lit(1)).alias("snapshot_count"), F.sum("_states").cast("long").alias("ping_count")
    )
    return counted.select(
        "source_zone",
        from_instant(F.col("_w.start")).alias("window_start"),
        from_instant(F.col("_w.end")).alias("window_end"),
        "snapshot_count",
        "ping_count",
    )
