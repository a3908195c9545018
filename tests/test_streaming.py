"""Streams and refreshes stopped and restarted from their checkpoints equal the batch results."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from airtrail import schemas
from airtrail.operators import airlines
from airtrail.operators.sessions import build_visits
from airtrail.operators.staging import stage_pings, stage_readings
from airtrail.operators.weather import attach_nearest_weather, keep_closest_visit
from airtrail.sources import tables
from airtrail.streaming import refresh
from airtrail.streaming.sources import read_stream, run_available
from airtrail.streaming.staging_streams import landed_stream, ping_stream, start_file_sink
from airtrail.streaming.visits_stream import closed_visits
from tests.arrivals import arrive_file


def test_landing_stream_lands_each_row_once(spark, feed, scratch):
    tables_dir, arrive = feed
    for step in range(3):
        arrive(step)
        raw = read_stream(spark, tables_dir, "position_polls", schemas.POSITION_POLLS)
        run_available(start_file_sink(landed_stream(raw), f"{scratch}/raw", f"{scratch}/ck"))
    landed = spark.read.parquet(f"{scratch}/raw").select("loaded_at", "source_zone", F.to_json("raw_payload"))
    source = tables.read_position_polls(spark, tables_dir).select(
        "loaded_at", "source_zone", F.to_json(F.parse_json("raw_payload"))
    )
    assert sorted(map(tuple, landed.collect())) == sorted(map(tuple, source.collect()))


def test_closed_visits_match_batch_visits_across_restarts(spark, feed, scratch):
    tables_dir, arrive = feed
    sink, checkpoint = f"{scratch}/visits", f"{scratch}/ck-visits"

    def drain():
        raw = read_stream(spark, tables_dir, "position_polls", schemas.POSITION_POLLS)
        # Four slots for many aircraft: each slot's state holds several keys.
        run_available(start_file_sink(closed_visits(ping_stream(raw), state_slots=4), sink, checkpoint))

    for step in range(3):
        arrive(step)
        drain()
    # A made-up closing snapshot three days after the last one moves event
    # time past every real session; its own session stays open.
    latest = tables.read_position_polls(spark, tables_dir).agg(F.max("loaded_at")).first()[0]
    payload = '{"time": 0, "states": [["closing", null, null, null, null, null, null, null, false, null]]}'
    closing = spark.createDataFrame([(latest + dt.timedelta(days=3), "~closing", payload)], schemas.POSITION_POLLS)
    closing_folder = os.path.join(scratch, "parts", "closing")
    closing.coalesce(1).write.parquet(closing_folder)
    arrive_file(closing_folder, os.path.join(tables_dir, "position_polls.parquet"), 999)
    drain()

    streamed = spark.read.parquet(sink)
    batch = (
        build_visits(stage_pings(tables.read_position_polls(spark, tables_dir)))
        .where(F.col("source_zone") != "~closing")
        .select(*streamed.columns)
    )
    assert streamed.count() > 0
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def _bucket_files(root):
    """{bucket folder: file names} of a bucket-partitioned store."""
    return {
        d: sorted(f for f in os.listdir(os.path.join(root, d)) if f.endswith(".parquet"))
        for d in os.listdir(root)
        if d.startswith("bucket=")
    }


def test_fact_store_rewrites_only_the_buckets_a_batch_can_change(spark, scratch):
    # Made-up aircraft, zone and weather: four aircraft visit at 10:00 and four at 14:00.
    early, late = ["e1", "e2", "e3", "e4"], ["l1", "l2", "l3", "l4"]

    def polls(rows):
        return spark.createDataFrame(
            [(dt.datetime.fromisoformat(t), "Z", json.dumps({"time": 0, "states": [
                [icao, "TST1", "Testland", None, None, 1.0, 2.0, 100.0, False, 50.0] for icao in icaos
            ]})) for t, icaos in rows],
            schemas.POSITION_POLLS,
        )

    def weather_polls(times):
        payload = json.dumps({"current": {"temperature_2m": 1.0, "wind_speed_10m": 2.0, "precipitation": 0.0,
                                          "cloud_cover": 10.0, "visibility": 9000.0}})
        return spark.createDataFrame(
            [(dt.datetime.fromisoformat(t), "Z", payload, 0.0, 0.0) for t in times], schemas.WEATHER_POLLS
        )

    zones = spark.createDataFrame([("Z", 0.0, 5.0, 0.0, 5.0, 0.0, 0.0)], schemas.ZONE_BOXES)
    lookup = airlines.load_airlines(spark.createDataFrame([("TST", "Test Air", False)], schemas.AIRLINE_CODES))
    store = refresh.FactStore(spark, os.path.join(scratch, "store"), zones, lookup, buckets=64)
    facts_root = store.path("visit_facts")

    store.add_pings(polls([("2024-01-01 10:00:00", early), ("2024-01-01 14:00:00", late)]), 0)
    store.add_readings(weather_polls(["2024-01-01 09:00:00", "2024-01-01 13:00:00", "2024-01-01 15:00:00"]), 0)

    def buckets_of(icaos):
        df = spark.createDataFrame([(i,) for i in icaos], "icao24 string")
        return {f"bucket={r[0]}" for r in df.select(refresh.bucket_of("icao24", buckets=64)).collect()}

    def changed(before, after):
        return {b for b in after if before.get(b) != after[b]}

    # New pings of one aircraft rewrite only its bucket.
    before = _bucket_files(facts_root)
    store.add_pings(polls([("2024-01-01 10:10:00", ["e1"])]), 1)
    assert changed(before, _bucket_files(facts_root)) == buckets_of(["e1"])

    # A reading between 09:00 and 13:00 can only move visits starting in that span.
    assert buckets_of(late) - buckets_of(early)
    before = _bucket_files(facts_root)
    store.add_readings(weather_polls(["2024-01-01 09:30:00"]), 1)
    assert changed(before, _bucket_files(facts_root)) == buckets_of(early)

    all_polls = polls([("2024-01-01 10:00:00", early), ("2024-01-01 14:00:00", late),
                       ("2024-01-01 10:10:00", ["e1"])])
    all_readings = stage_readings(weather_polls(
        ["2024-01-01 09:00:00", "2024-01-01 13:00:00", "2024-01-01 15:00:00", "2024-01-01 09:30:00"]))
    batch = airlines.attach_airline(
        keep_closest_visit(attach_nearest_weather(build_visits(stage_pings(all_polls)), all_readings)), lookup)
    assert sorted(map(tuple, store.facts().collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_batches_without_pings_rebuild_nothing(spark, scratch):
    # Made-up zone and lookup; the batches carry no aircraft states at all.
    zones = spark.createDataFrame([("Z", 0.0, 5.0, 0.0, 5.0, 0.0, 0.0)], schemas.ZONE_BOXES)
    lookup = airlines.load_airlines(spark.createDataFrame([("TST", "Test Air", False)], schemas.AIRLINE_CODES))
    store = refresh.FactStore(spark, os.path.join(scratch, "store"), zones, lookup, buckets=8)
    store.add_pings(spark.createDataFrame([], schemas.POSITION_POLLS), 0)
    empty_states = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10), "Z", json.dumps({"time": 0, "states": []}))], schemas.POSITION_POLLS
    )
    store.add_pings(empty_states, 1)
    assert store.visit_store.add(stage_pings(empty_states), 2) == []
    assert store.facts().count() == 0
