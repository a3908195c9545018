"""Recovered airlines, timetables, map cells, the mask audit and weather effects, each on a hand-worked case of made-up rows."""

import re
from collections import Counter

import pytest

from airtrail import schemas
from airtrail.operators import callsigns, privacy, weather, zones
from tests.helpers import at, position_payload, position_polls_df, readings_df, rows_of


def _t(hm):
    return at(f"2024-01-01 {hm}:00")


def visits_df(spark, rows):
    full = [(icao, callsign, "Testland", zone, n, _t(a), _t(b), 0, 1) for n, (icao, callsign, zone, a, b) in enumerate(rows, 1)]
    return spark.createDataFrame(full, schemas.VISITS)


def test_airline_comes_from_the_nearest_visit_with_a_callsign(spark):
    visits = visits_df(spark, [
        ("a", None, "Z", "10:00", "10:10"),  # 1: CGV1 touches it, OVA2 is a minute later
        ("a", "CGV1", "Y", "09:00", "10:00"),
        ("a", "OVA2", "Z", "10:11", "10:20"),
        ("a", "  ", "Y", "10:30", "10:40"),  # 4: OVA2 ended 10 minutes before, XXX3 starts 10 minutes after in the same zone
        ("a", "XXX3 ", "Y", "10:50", "11:50"),
        ("a", None, "Z", "11:00", "11:10"),  # 6: within XXX3, whatever starts or ends nearer
        ("b", None, "Z", "10:00", "10:10"),  # 7: other aircraft tell nothing
        ("c", None, "Z", "12:00", "12:00"),  # 8: both overlap; the earlier start wins in the same zone only
        ("c", "CGV8", "Y", "11:00", "13:00"), ("c", "OVA8", "Z", "11:30", "12:30"), ("c", "OVA9", "Z", "11:40", "12:40"),
        (None, None, "Z", "10:00", "10:10"), (None, "CGV1", "Z", "10:00", "10:10"),
    ])
    lookup = spark.createDataFrame([("CGV", "Cargovia", True), ("OVA", "Orvendal Air", False)], schemas.AIRLINE_CODES)
    found = callsigns.recover_airlines(visits, lookup)
    assert rows_of(found, ["visit_id", "donor_zone", "donor_start", "donor_callsign", "airline_name", "is_cargo"]) == [
        (1, "Y", _t("09:00"), "CGV1", "Cargovia", True),
        (4, "Y", _t("10:50"), "XXX3 ", "Unknown", False),
        (6, "Y", _t("10:50"), "XXX3 ", "Unknown", False),
        (7, None, None, None, "Unknown", False),
        (8, "Z", _t("11:30"), "OVA8", "Orvendal Air", False),
    ]


def test_usual_minute_goes_round_midnight(spark):
    rows = [("ab1 ", "01 23:50:30"), ("AB1", "03 00:10:00"), ("AB1", "03 12:00:00"), (" AB1", "04 23:58:59"), ("AB1", "04 23:58:59"),
            ("CD2", "01 10:00:00"), ("CD2", "02 10:09:00"), ("  ", "01 10:00:00"), (None, "01 10:00:00")]
    full = [(f"i{k}", c, "Testland", "Z", 1, at(f"2024-01-{t}"), at(f"2024-01-{t}"), 0, 1) for k, (c, t) in enumerate(rows)]
    found = callsigns.infer_timetable(spark.createDataFrame(full, schemas.VISITS))
    assert rows_of(found) == [("Z", "AB1", 3, 1438, round(20 / 3, 6)), ("Z", "CD2", 2, 600, 4.5)]


def test_map_cells_keep_their_sums_at_every_level(spark):
    rows = [("a", 0.5, -0.5, 100.0, True, None), ("a", 0.5, -0.5, None, False, None), (None, 0.51, -0.25, 200.0, None, None),
            ("b", 180.0, 90.0, None, False, 5.0), ("b", 180.1, 0.0, 1.0, True, 1.0), ("b", None, 0.0, 1.0, True, 1.0)]
    pings = spark.createDataFrame([(_t("10:00"), "Z", i, None, None, x, y, h, g, v) for i, x, y, h, g, v in rows], schemas.PINGS)
    found = zones.traffic_map(pings)
    assert rows_of(found.where("level = 0")) == [(0, 0, -1, 3, 1, 1, 150.0, None), (0, 180, 90, 1, 1, 0, None, 5.0)]
    assert rows_of(found.where("level = 2")) == [(2, 2, -1, 1, 0, 0, 200.0, None), (2, 2, -2, 2, 1, 1, 100.0, None), (2, 720, 360, 1, 1, 0, None, 5.0)]
    assert rows_of(found.groupBy("level").sum("ping_count")) == [(level, 4) for level in range(7)]


def test_map_counts_aircraft_without_holding_them_for_every_level(spark):
    places = [(i, (k * 37 % 300 - 150) / 64, (k * k % 200 - 100) / 64) for i in "abc" for k in range(ord(i) - 60)]
    pings = spark.createDataFrame([(_t("10:00"), "Z", i, None, None, x, y, None, None, None) for i, x, y in places], schemas.PINGS)
    found = zones.traffic_map(pings)
    cells = {(n, x * 2**n // 1, y * 2**n // 1, i) for n in range(7) for i, x, y in places}
    assert {(r["level"], r["cell_x"], r["cell_y"]): r["aircraft_count"] for r in found.collect()} == Counter(c[:3] for c in cells)
    after_levels = found._jdf.queryExecution().sparkPlan().toString().split("Generate")[0]
    assert "keys=[level" in after_levels and not re.search(r"keys=\[[^]]*icao24", after_levels)


def test_only_pairs_of_one_aircraft_give_it_away(spark):
    rows = [("a", "N12", "X", "Z", "Unknown"), ("a", "N12", "X", "Y", "Unknown"),
            ("a", None, None, "Z", "Unknown"), ("a", None, None, "Z", "Unknown"),
            ("a", "N13", "X", "Z", "Unknown"),  # once only
            ("a", "N14", "X", "Z", "Unknown"), ("b", "N14", "X", "Y", "Unknown"),
            ("a", "N15", "X", "Z", "Unknown"), (None, "N15", "X", "Z", "Unknown"),
            ("a", "CGV", "X", "Z", "Cargovia"), ("a", "CGV", "X", "Z", "Cargovia")]
    columns = "icao24 string, callsign_prefix string, origin_country string, source_zone string, airline_name string, visit_start timestamp_ntz, visit_end timestamp_ntz"
    facts = spark.createDataFrame([(*r, _t(f"10:{k:02}"), _t(f"11:{k:02}")) for k, r in enumerate(rows)], columns)
    assert rows_of(privacy.audit_identifier_mask(facts)) == [("N12", "X", 2, 2, _t("10:00"), _t("11:01")), (None, None, 2, 1, _t("10:02"), _t("11:03"))]


def test_weather_effect_leaves_out_the_rhythm_of_the_day(spark):
    state = lambda n: position_payload([[f"i{k}", None, None] for k in range(n)] * 2)
    polls = position_polls_df(spark, [(f"2024-01-01 {t}:00", z, state(n)) for t, z, n in [
        ("10:00", "Z", 1), ("10:00", "Z", 1), ("10:30", "Z", 3), ("11:00", "Z", 9), ("11:30", "Z", 7), ("10:00", "Y", 0),
    ]])
    readings = readings_df(spark, [("Z", f"2024-01-01 {t}:00", temp, 5.0) for t, temp in [("10:00", 1.0), ("10:30", 2.0), ("11:00", 8.0), ("11:30", 7.0)]])
    found = {(r["source_zone"], r["measurement"]): tuple(r)[2:] for r in weather.weather_effect_on_traffic(polls, readings).collect()}
    assert len(found) == 10
    assert found["Z", "temperature_c"] == pytest.approx((4, 2.0, 1.0))
    assert found["Z", "wind_speed_kmh"] == (4, None, None)
    assert found["Y", "temperature_c"] == (0, None, None)
