"""A hand-worked end-to-end case: sessions, nearest weather, top-one rule, hourly mart.

All rows are made up for the test. Zones and airlines reuse names of the
invented test tables.
"""

import pytest
from pyspark.sql import functions as F

from airtrail.operators import airlines, marts, sessions, weather
from airtrail.schemas import AIRLINE_CODES
from tests.helpers import at, pings_df, readings_df, rows_of

PINGS = [
    ("a00001", "CGV101", "ORVENDAL", "2024-01-01 10:00:00"),
    ("a00001", "CGV101", "ORVENDAL", "2024-01-01 10:30:59"),  # 30 boundaries: same visit
    ("a00001", "CGV101", "ORVENDAL", "2024-01-01 11:01:00"),  # 31 boundaries: new visit
    ("b00002", "OVA7", "BRADUNE", "2024-01-01 10:10:00"),  # nearest reading is later
    ("b00002", "OVA7", "KELHAVEN", "2024-01-01 11:00:00"),  # same visit number, other zone
    ("c00003", None, "ORVENDAL", "2024-01-01 10:05:00"),  # NULL group key
    ("c00003", "NWD22", "ORVENDAL", "2024-01-01 10:18:00"),  # callsign changes in a session
    ("d00004", "PVT1", "MORBURG", "2024-01-01 10:15:00"),  # no weather, unknown airline
    ("e00005", "FRX8", "MORBURG", "2024-01-01 09:00:00"),  # NULL distance must lose
    ("e00005", "FRX8", "BRADUNE", "2024-01-01 10:40:00"),
    ("f00006", "OVA5", "ORVENDAL", "2024-01-01 10:10:00"),  # midway between two readings
    ("f00006", "OVA5", "ORVENDAL", "2024-01-01 10:10:00"),  # repeated ping
]
READINGS = [
    ("ORVENDAL", "2024-01-01 10:00:00", 2.0, 10.0),
    ("ORVENDAL", "2024-01-01 10:20:00", 4.0, 20.0),
    ("BRADUNE", "2024-01-01 10:11:00", 6.0, 30.0),
    ("KELHAVEN", "2024-01-01 11:05:00", 8.0, 40.0),
]
LOOKUP = [("CGV", "Cargovia", True), ("FRX", "Freightrix", True), ("OVA", "Orvendal Air", False),
          ("NWD", "Northwind Airways", False)]

# icao24, callsign, zone, visit_id, start, duration, pings, weather time, kept by the top-one rule
EXPECTED_VISITS = [
    ("a00001", "CGV101", "ORVENDAL", 1, "10:00:00", 30, 2, "10:00:00", True),
    ("a00001", "CGV101", "ORVENDAL", 2, "11:01:00", 0, 1, "10:20:00", True),
    ("b00002", "OVA7", "BRADUNE", 1, "10:10:00", 0, 1, "10:11:00", True),
    ("b00002", "OVA7", "KELHAVEN", 1, "11:00:00", 0, 1, "11:05:00", False),
    ("c00003", None, "ORVENDAL", 1, "10:05:00", 0, 1, "10:00:00", False),
    ("c00003", "NWD22", "ORVENDAL", 1, "10:18:00", 0, 1, "10:20:00", True),
    ("d00004", "PVT1", "MORBURG", 1, "10:15:00", 0, 1, None, True),
    ("e00005", "FRX8", "MORBURG", 1, "09:00:00", 0, 1, None, False),
    ("e00005", "FRX8", "BRADUNE", 1, "10:40:00", 0, 1, "10:11:00", True),
    ("f00006", "OVA5", "ORVENDAL", 1, "10:10:00", 0, 2, "10:00:00", True),
]


def _t(hms):
    return None if hms is None else at(f"2024-01-01 {hms}")


@pytest.fixture()
def case(spark):
    pings = pings_df(spark, PINGS)
    readings = readings_df(spark, READINGS)
    lookup = airlines.load_airlines(spark.createDataFrame(LOOKUP, AIRLINE_CODES))
    visits = sessions.build_visits(pings)
    with_weather = weather.attach_nearest_weather(visits, readings)
    return visits, with_weather, lookup


def test_visits_and_nearest_weather(case):
    _, with_weather, _ = case
    got = rows_of(
        with_weather,
        ["icao24", "callsign", "source_zone", "visit_id", "visit_start", "duration_minutes", "ping_count",
         "weather_loaded_at"],
    )
    expected = sorted(
        ((i, c, z, v, _t(s), d, p, _t(w)) for i, c, z, v, s, d, p, w, _ in EXPECTED_VISITS),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )
    assert got == expected


def test_top_one_rule_keeps_expected_visits(case):
    _, with_weather, _ = case
    kept = rows_of(weather.keep_closest_visit(with_weather), ["icao24", "source_zone", "callsign", "visit_id"])
    expected = sorted(
        ((i, z, c, v) for i, c, z, v, *_, keep in EXPECTED_VISITS if keep),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )
    assert kept == expected
    dropped = weather.visits_dropped_by_closest_rule(with_weather)
    assert dropped.count() + len(kept) == with_weather.count()


def test_hourly_traffic_with_top_one_rule(case):
    _, with_weather, lookup = case
    facts = airlines.attach_airline(weather.keep_closest_visit(with_weather), lookup)
    hourly = marts.hourly_traffic(facts).collect()
    got = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in hourly]
    assert got == [
        ("BRADUNE", _t("10:00:00"), 2, 1, 50.0, 0.0, 6.0, 30.0),
        ("MORBURG", _t("10:00:00"), 1, 0, 0.0, 0.0, None, None),
        ("ORVENDAL", _t("10:00:00"), 3, 1, 33.3, 10.0, 2.666667, 13.333333),
        ("ORVENDAL", _t("11:00:00"), 1, 1, 100.0, 0.0, 4.0, 20.0),
    ]
    shares = {r["source_zone"]: r["cargo_share_pct"] for r in marts.zone_cargo_share(marts.hourly_traffic(facts)).collect()}
    assert shares == {"BRADUNE": 50.0, "MORBURG": 0.0, "ORVENDAL": 50.0}


def test_all_visits_keep_every_row(case):
    visits, with_weather, lookup = case
    facts = airlines.attach_airline(with_weather, lookup)
    assert facts.count() == visits.count() == len(EXPECTED_VISITS)
    total = marts.hourly_traffic(facts).agg(F.sum("visit_count")).first()[0]
    assert total == len(EXPECTED_VISITS)
