"""Edge cases of staging, landing, joins, rounding, masking and ordering.

Every row here is made up for the test.
"""

import datetime as dt
import json
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from airtrail import schemas
from airtrail.functions.rounding import share_pct_half_even, share_pct_half_up
from airtrail.functions.timeutil import minute_boundaries, truncate_hour
from airtrail.operators import airlines, marts, privacy, reports, staging, weather, zones
from airtrail.operators.sessions import build_visits, ping_gaps
from airtrail.plans.incremental import append_new_pings, newer_than_mark
from airtrail.session import use_utc
from airtrail.sources import landing
from airtrail.sources.zones import tag_weather_sites
from tests.helpers import at, pings_df, position_payload, position_polls_df, readings_df, rows_of

STATE = ["abc123", "OVA12   ", "Västra", None, None, 2.5, 51.2, 300.0, False, 80]


def test_states_null_missing_or_empty_give_no_pings(spark):
    raw = position_polls_df(spark, [
        ("2024-01-01 10:00:00", "Z", json.dumps({"states": None})),
        ("2024-01-01 10:00:01", "Z", json.dumps({"time": 1})),
        ("2024-01-01 10:00:02", "Z", json.dumps({"states": []})),
    ])
    assert staging.stage_pings(raw).count() == 0
    assert staging.explode_states(raw).count() == 0


def test_short_state_gives_nulls_and_strings_stay_exact(spark):
    raw = position_polls_df(spark, [
        ("2024-01-01 10:00:00", "Z", position_payload([["b"], STATE])),
    ])
    rows = {r["icao24"]: r for r in staging.stage_pings(raw).collect()}
    short = rows["b"]
    assert [short[c] for c in ("callsign", "origin_country", "longitude", "latitude", "baro_altitude",
                                "on_ground", "velocity")] == [None] * 7
    full = rows["abc123"]
    assert full["callsign"] == "OVA12   " and full["origin_country"] == "Västra"
    assert full["velocity"] == 80.0 and full["longitude"] == 2.5 and full["latitude"] == 51.2


def test_text_in_numeric_slot_fails(spark):
    bad = list(STATE)
    bad[5] = "east"
    raw = position_polls_df(spark, [("2024-01-01 10:00:00", "Z", position_payload([bad]))])
    with pytest.raises(Exception):
        staging.stage_pings(raw).collect()


@pytest.mark.parametrize(("slot", "value"), [
    (0, 123), (1, True), (2, ["x"]), (5, "2.5"), (6, {"x": 1}), (7, True), (8, 1), (8, "true"), (9, False),
])
def test_wrong_json_type_in_a_slot_fails(spark, slot, value):
    bad = [value if k == slot else v for k, v in enumerate(STATE)]
    raw = position_polls_df(spark, [("2024-01-01 10:00:00", "Z", position_payload([STATE, bad]))])
    with pytest.raises(PySparkException):
        staging.stage_pings(raw).collect()


@pytest.mark.parametrize("state", [{"a": 1}, "abc123", 7])
def test_state_that_is_not_an_array_fails(spark, state):
    raw = position_polls_df(spark, [("2024-01-01 10:00:00", "Z", json.dumps({"states": [state]}))])
    with pytest.raises(PySparkException):
        staging.stage_pings(raw).collect()


@pytest.mark.parametrize("current", [{"visibility": "3.5"}, {"cloud_cover": True}, {"precipitation": [1]}, "mild", [1.5]])
def test_wrong_json_type_in_a_reading_fails(spark, current):
    rows = [(at("2024-01-01 10:00:00"), "Z", json.dumps({"current": current}))]
    raw = spark.createDataFrame(rows, "loaded_at timestamp_ntz, source_zone string, raw_payload string")
    with pytest.raises(PySparkException):
        staging.stage_readings(raw).collect()


def test_all_json_numbers_become_doubles(spark):
    current = '{"temperature_2m": 3, "wind_speed_10m": 2.25, "precipitation": 1e-3, "cloud_cover": null, "visibility": 12345678901234567890123}'
    rows = [(at("2024-01-01 10:00:00"), "Z", f'{{"current": {current}}}')]
    raw = spark.createDataFrame(rows, "loaded_at timestamp_ntz, source_zone string, raw_payload string")
    assert tuple(staging.stage_readings(raw).first())[2:] == (3.0, 2.25, 0.001, None, 12345678901234567890123.0)


def test_element_that_is_not_an_array_fails_explode(spark):
    raw = position_polls_df(spark, [("2024-01-01 10:00:00", "Z", json.dumps({"states": [{"a": 1}]}))])
    with pytest.raises(Exception):
        staging.explode_states(raw).collect()


def test_slot_count_counts_every_slot(spark):
    raw = position_polls_df(spark, [
        ("2024-01-01 10:00:00", "Z", position_payload([STATE + [None] * 7, STATE + [None] * 8])),
    ])
    assert sorted(r["slot_count"] for r in staging.explode_states(raw).collect()) == [17, 18]


def test_reading_without_current_gives_nulls(spark):
    raw = spark.createDataFrame(
        [
            (at("2024-01-01 10:00:00"), "Z", json.dumps({"latitude": 1.0}), 1.0, 2.0),
            (at("2024-01-01 10:15:00"), "Z", json.dumps({"current": {"temperature_2m": 3.5, "cloud_cover": 40,
                                                                      "precipitation": None}}), 1.0, 2.0),
        ],
        schemas.WEATHER_POLLS,
    )
    rows = sorted(staging.stage_readings(raw).collect(), key=lambda r: r["loaded_at"])
    assert [rows[0][m] for m in schemas.MEASUREMENTS] == [None] * 5
    assert [rows[1][m] for m in schemas.MEASUREMENTS] == [3.5, None, None, 40.0, None]


def test_site_tagging_is_exact_and_smallest_name_wins(spark):
    zone_rows = spark.createDataFrame(
        [("BETA", 0.0, 1.0, 0.0, 1.0, 10.5, 20.25), ("ALPHA", 0.0, 1.0, 0.0, 1.0, 10.5, 20.25),
         ("GAMMA", 0.0, 1.0, 0.0, 1.0, None, None)],
        schemas.ZONE_BOXES,
    )
    weather_rows = spark.createDataFrame(
        [(at("2024-01-01 10:00:00"), None, "{}", 10.5, 20.25),
         (at("2024-01-01 10:00:01"), "OWN", "{}", 10.5, 20.25),
         (at("2024-01-01 10:00:02"), None, "{}", 10.50001, 20.25),
         (at("2024-01-01 10:00:03"), None, "{}", None, 20.25)],
        schemas.WEATHER_POLLS,
    )
    got = [(r["given_zone"], r["tagged_zone"]) for r in
           tag_weather_sites(weather_rows, zone_rows).orderBy("loaded_at").collect()]
    assert got == [(None, "ALPHA"), ("OWN", "ALPHA"), (None, None), (None, None)]
    readings = staging.stage_readings(weather_rows, zone_rows).orderBy("loaded_at").collect()
    assert [r["source_zone"] for r in readings] == ["ALPHA", "OWN", None, None]


def test_malformed_json_fails_the_load_and_writes_nothing(spark, scratch):
    target = os.path.join(scratch, "raw")
    good = position_polls_df(spark, [("2024-01-01 10:00:00", "Z", position_payload([STATE]))])
    landing.land_positions(good, target)
    bad = position_polls_df(spark, [
        ("2024-01-01 10:15:00", "Z", position_payload([STATE])),
        ("2024-01-01 10:15:01", "Z", '{"states": [[1, 2'),
    ])
    with pytest.raises(Exception):
        landing.land_positions(bad.repartition(2), target)
    assert spark.read.parquet(target).count() == 1


def test_landing_keeps_the_document_and_fills_missing_load_time(spark, scratch):
    target = os.path.join(scratch, "raw")
    payload = '{"states": [["x", null, 1, 2.50, true]], "extra": {"k": [1, "two"]}}'
    rows = spark.createDataFrame([(None, " z ", payload)], schemas.POSITION_POLLS)
    when = dt.datetime(2024, 5, 1, 12, 0)
    landing.land_positions(rows, target, load_time=when)
    landed = spark.read.parquet(target)
    assert landed.schema == schemas.RAW_SNAPSHOTS
    row = landed.select("loaded_at", "source_zone", F.to_json("raw_payload").alias("j")).first()
    assert row["loaded_at"] == when and row["source_zone"] == " z "
    assert json.loads(row["j"]) == json.loads(payload)


def test_repeated_prefix_is_refused(spark):
    lookup = spark.createDataFrame([("OVA", "A", False), ("OVA", "B", True), ("NWD", "C", False)],
                                   schemas.AIRLINE_CODES)
    with pytest.raises(airlines.DuplicatePrefixError):
        airlines.load_airlines(lookup)


def test_prefix_matching_is_literal(spark):
    lookup = airlines.load_airlines(spark.createDataFrame([("CGV", "Cargovia", True)], schemas.AIRLINE_CODES))
    visits = spark.createDataFrame(
        [(c,) for c in [" CGV1 ", "cgv1", "   ", None, "CG", "\tCGV1"]], "callsign string"
    )
    for c in schemas.VISITS_WEATHER_COLUMNS:
        if c != "callsign":
            visits = visits.withColumn(c, F.lit(None).cast(dict(
                (f.name, f.dataType) for f in schemas.VISITS_WEATHER.fields)[c]))
    facts = airlines.attach_airline(visits.select(*schemas.VISITS_WEATHER_COLUMNS), lookup)
    got = {r["callsign"]: (r["callsign_prefix"], r["airline_name"], r["is_cargo"]) for r in facts.collect()}
    assert got == {
        " CGV1 ": ("CGV", "Cargovia", True),
        "cgv1": ("cgv", "Unknown", False),
        "   ": ("", "Unknown", False),
        None: (None, "Unknown", False),
        "CG": ("CG", "Unknown", False),
        "\tCGV1": ("\tCG", "Unknown", False),
    }


def test_minute_boundaries_and_gap_rule(spark):
    df = spark.createDataFrame(
        [(at("2024-01-01 10:00:59"), at("2024-01-01 10:31:00")), (at("2024-01-01 10:00:00"), at("2024-01-01 10:30:59"))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(minute_boundaries("a", "b")).collect()] == [31, 30]


def test_nearest_reading_with_null_value_is_not_filled(spark):
    pings = pings_df(spark, [("a1", "X", "Z", "2024-01-01 10:00:00")])
    readings = readings_df(spark, [("Z", "2024-01-01 10:00:10", None, 5.0), ("Z", "2024-01-01 10:05:00", 7.0, 6.0)])
    row = weather.attach_nearest_weather(build_visits(pings), readings).first()
    assert row["weather_loaded_at"] == at("2024-01-01 10:00:10")
    assert row["temperature_c"] is None and row["wind_speed_kmh"] == 5.0


def test_only_reading_far_away_still_matches(spark):
    pings = pings_df(spark, [("a1", "X", "Z", "2024-01-01 10:00:00"), ("a2", "Y", "Z", "2024-01-20 03:00:00")])
    readings = readings_df(spark, [("Z", "2024-01-09 00:00:00", 1.0, 2.0)])
    for width in (60, 3600, 10**9):
        got = weather.attach_nearest_weather(build_visits(pings), readings, bucket_seconds=width).collect()
        assert {r["weather_loaded_at"] for r in got} == {at("2024-01-09 00:00:00")}


def test_same_second_tie_prefers_earlier_time_then_lower_values(spark):
    pings = pings_df(spark, [("a1", "X", "Z", "2024-01-01 10:00:00.900")])
    readings = readings_df(spark, [
        ("Z", "2024-01-01 10:00:00.500", 9.0, 1.0),
        ("Z", "2024-01-01 10:00:00.200", None, 1.0),
        ("Z", "2024-01-01 10:00:00.200", 3.0, 1.0),
    ])
    row = weather.attach_nearest_weather(build_visits(pings), readings).first()
    assert row["weather_loaded_at"] == at("2024-01-01 10:00:00.200") and row["temperature_c"] == 3.0


def test_zone_boxes_edges_outside_and_overlap(spark):
    boxes = spark.createDataFrame(
        [("A", 0.0, 1.0, 0.0, 1.0, None, None), ("B", 0.5, 2.0, 0.5, 2.0, None, None),
         ("C", None, 1.0, 0.0, 1.0, None, None), ("D", 1.0, 3.0, 2.0, 3.0, None, None)],
        schemas.ZONE_BOXES,
    )
    pings = spark.createDataFrame(
        [(at("2024-01-01 10:00:00"), "P", "edge", None, None, 1.0, 1.0, None, None, None),
         (at("2024-01-01 10:00:00"), "P", "out", None, None, 5.0, 5.0, None, None, None),
         (at("2024-01-01 10:00:00"), "P", "both", None, None, 0.75, 0.75, None, None, None),
         (at("2024-01-01 10:00:00"), "P", "nopos", None, None, None, 0.75, None, None, None)],
        schemas.PINGS,
    )
    got = sorted((r["icao24"], r["assigned_zone"]) for r in zones.assign_zones(pings, boxes).collect())
    assert got == [("both", "A"), ("both", "B"), ("edge", "A"), ("edge", "B")]
    pairs = {(r["zone_a"], r["zone_b"]): (r["overlap_lat"], r["overlap_lon"])
             for r in zones.overlapping_zones(boxes).collect()}
    assert pairs == {("A", "B"): (0.5, 0.5), ("B", "D"): (1.0, 0.0)}


def test_share_rounding_rules(spark):
    df = spark.createDataFrame([(1, 16), (1, 3), (2, 3), (0, 5), (1, 8)], "c long, n long")
    got = df.select(share_pct_half_up(F.col("c"), F.col("n")), share_pct_half_even(F.col("c"), F.col("n"))).collect()
    assert [tuple(r) for r in got] == [(6.3, 6.2), (33.3, 33.3), (66.7, 66.7), (0.0, 0.0), (12.5, 12.5)]


def test_hour_truncation_does_not_shift_in_daylight_saving_gap(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        use_utc(spark)
        df = spark.createDataFrame([(at("2024-03-31 02:30:00"),)], "t timestamp_ntz")
        out = df.select(truncate_hour("t").alias("h"))
        assert out.schema["h"].dataType == schemas.VISITS["visit_start"].dataType
        assert out.first()["h"] == at("2024-03-31 02:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _facts(spark, rows):
    base = {c: None for c in schemas.VISIT_FACT_COLUMNS}
    data = []
    for r in rows:
        d = dict(base)
        d.update(r)
        data.append(tuple(d[c] for c in schemas.VISIT_FACT_COLUMNS))
    return spark.createDataFrame(data, schemas.VISIT_FACTS)


def test_recent_visits_are_stable_under_any_partitioning(spark):
    start = at("2024-01-01 10:00:00")
    facts = _facts(spark, [
        {"icao24": f"a{i:05d}", "source_zone": "Z", "visit_id": 1, "visit_start": start, "airline_name": "Unknown",
         "callsign": None, "is_cargo": False}
        for i in range(25)
    ])
    one = [r["icao24"] for r in reports.recent_visits(facts.repartition(1), privacy.ADMIN_ROLE).collect()]
    many = [r["icao24"] for r in reports.recent_visits(facts.repartition(7), privacy.ADMIN_ROLE).collect()]
    assert one == many == [f"a{i:05d}" for i in range(20)]
    masked = reports.recent_visits(facts, "REPORTER").collect()
    assert {r["icao24"] for r in masked} == {privacy.MASK_TEXT} and [r["recent_rank"] for r in masked] == list(range(1, 21))


def test_mask_covers_null_callsign_and_only_the_exact_admin_role(spark):
    facts = _facts(spark, [
        {"icao24": "u1", "callsign": None, "airline_name": "Unknown", "callsign_prefix": None, "origin_country": "X"},
        {"icao24": "k1", "callsign": "OVA1", "airline_name": "Orvendal Air", "callsign_prefix": "OVA"},
    ])
    masked = {r["airline_name"]: r for r in privacy.mask_identifiers(facts, "accountadmin").collect()}
    assert masked["Unknown"]["icao24"] == masked["Unknown"]["callsign"] == privacy.MASK_TEXT
    assert masked["Unknown"]["origin_country"] == "X" and masked["Orvendal Air"]["icao24"] == "k1"
    admin = {r["airline_name"]: r for r in privacy.mask_identifiers(facts, privacy.ADMIN_ROLE).collect()}
    assert admin["Unknown"]["icao24"] == "u1" and admin["Unknown"]["callsign"] is None


def test_hourly_and_zone_share_differ_on_halves(spark):
    rows = [{"source_zone": "Z", "visit_start": at("2024-01-01 10:05:00"), "is_cargo": i == 0,
             "duration_minutes": 0} for i in range(16)]
    facts = _facts(spark, rows)
    hourly = marts.hourly_traffic(facts)
    assert hourly.first()["cargo_share_pct"] == 6.3
    assert marts.zone_cargo_share(hourly).first()["cargo_share_pct"] == 6.2


def test_mark_is_strict_and_empty_target_loads_everything(spark, scratch):
    raw = position_polls_df(spark, [
        ("2024-01-01 10:00:00", "Z", position_payload([STATE])),
        ("2024-01-01 10:15:00", "Z", position_payload([STATE])),
        ("2024-01-01 10:30:00", "Z", position_payload([STATE])),
    ])
    target = staging.stage_pings(raw.where(F.col("loaded_at") <= at("2024-01-01 10:15:00")))
    assert [r["loaded_at"] for r in newer_than_mark(raw, target).collect()] == [at("2024-01-01 10:30:00")]
    assert newer_than_mark(raw, target.limit(0)).count() == 3

    path = os.path.join(scratch, "pings")
    spark.createDataFrame([], schemas.PINGS).write.parquet(path)
    append_new_pings(raw, path)
    assert spark.read.parquet(path).count() == 3
    append_new_pings(raw, path)
    assert spark.read.parquet(path).count() == 3


def test_ping_gaps_treat_null_and_case_as_distinct_aircraft(spark):
    pings = pings_df(spark, [
        (None, "A", "Z", "2024-01-01 10:00:00"), (None, "B", "Z", "2024-01-01 10:00:00"),
        ("abc", "A", "Z", "2024-01-01 10:10:00"), ("ABC", "A", "Z", "2024-01-01 10:20:00"),
    ])
    got = rows_of(ping_gaps(pings), ["icao24", "ping_rows", "minutes_since_previous"])
    assert got == [("ABC", 1, None), ("abc", 1, None), (None, 2, None)]


def test_callsign_split_counts_changed_and_missing_callsigns(spark):
    pings = pings_df(spark, [
        # One session that changes callsign and also has a ping without one.
        ("a1", "OVA1", "Z", "2024-01-01 10:00:00"), ("a1", "OVA2", "Z", "2024-01-01 10:15:00"),
        ("a1", None, "Z", "2024-01-01 10:30:00"),
        # A second session of a1 after a 31-boundary gap, one callsign only.
        ("a1", "OVA1", "Z", "2024-01-01 11:01:00"),
        # Case differs, so the callsigns differ.
        ("b2", "abc", "Z", "2024-01-01 10:00:00"), ("b2", "ABC", "Z", "2024-01-01 10:05:00"),
        # Only pings without a callsign: missing, but not changed.
        ("c3", None, "Y", "2024-01-01 10:00:00"),
    ])
    got = rows_of(reports.callsign_changes_by_zone(build_visits(pings)), [
        "source_zone", "session_count", "visit_row_count", "split_session_count",
        "changed_callsign_sessions", "missing_callsign_sessions", "extra_visit_rows",
    ])
    assert got == [("Y", 1, 1, 0, 0, 1, 0), ("Z", 3, 6, 2, 2, 1, 3)]


def test_weather_gap_counts_distance_beyond_one_poll(spark):
    visits = build_visits(pings_df(spark, [
        ("a1", "X", "Z", "2024-01-01 10:00:00"), ("b2", "X", "Z", "2024-01-01 10:40:00"),
        ("c3", "X", "Z", "2024-01-02 09:00:00"), ("d4", "X", "Y", "2024-01-01 10:00:00"),
    ]))
    # Exactly 900 s away is not a gap; 901 s is.
    readings = readings_df(spark, [("Z", "2024-01-01 10:15:00", 1.0, 1.0), ("Z", "2024-01-01 10:55:01", 1.0, 1.0)])
    got = rows_of(reports.weather_gap_visits(weather.attach_nearest_weather(visits, readings)))
    assert got == [
        ("Y", dt.date(2024, 1, 1), 1, 0, 1, None),
        ("Z", dt.date(2024, 1, 1), 2, 1, 0, 901),
        ("Z", dt.date(2024, 1, 2), 1, 1, 0, 79499),
    ]
