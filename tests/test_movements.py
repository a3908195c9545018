"""Landings, transfers, outages, zone groups and fact changes, each on a hand-worked case of made-up rows."""

from airtrail import schemas
from airtrail.operators import changes, feed, marts, movements
from tests.helpers import at, pings_df, position_payload, position_polls_df, rows_of


def _t(hm):
    return at(f"2024-01-01 {hm}:00")


def ground_pings(spark, rows):
    full = [(_t(t), zone, icao, callsign, "Testland", 0.0, 0.0, 100.0, ground, 50.0) for icao, callsign, zone, t, ground in rows]
    return spark.createDataFrame(full, schemas.PINGS)


def test_landings_and_takeoffs_alternate_within_a_visit(spark):
    pings = ground_pings(spark, [
        ("a1", "X1", "Z", "10:00", True),  # first seen on the ground: no landing
        ("a1", "X1", "Z", "10:10", False),
        ("a1", None, "Z", "10:20", None),  # tells nothing, but keeps the visit going
        ("a1", "B ", "Z", "10:45", True),
        ("a1", "A ", "Z", "10:45", False),  # one ping on the ground decides
        ("a1", "A ", "Z", "10:45", False),
        ("a1", "X1", "Z", "11:16", False),  # 31 minutes later: another visit
        ("a1", "X1", "Z", "11:20", True),
        ("a1", "X1", "Y", "11:21", False),  # other zones tell nothing
        ("b2", None, "Z", "10:00", False),
        ("b2", None, "Z", "10:05", True),
        (None, "X1", "Z", "10:00", False),
        (None, "X1", "Z", "10:05", True),
    ])
    assert rows_of(movements.airport_movements(pings)) == [
        ("a1", "Z", 1, "landing", _t("10:10"), _t("10:45"), "A "),
        ("a1", "Z", 1, "takeoff", _t("10:00"), _t("10:10"), "X1"),
        ("a1", "Z", 2, "landing", _t("11:16"), _t("11:20"), "X1"),
        ("b2", "Z", 1, "landing", _t("10:00"), _t("10:05"), None),
    ]


def test_transfers_skip_overlaps_and_returns_to_the_same_zone(spark):
    pings = pings_df(spark, [(icao, callsign, zone, f"2024-01-01 {t}") for icao, callsign, zone, t in [
        ("a1", "OVA1", "A", "10:00:00"), ("a1", "OVA1", "A", "10:20:00"),
        ("a1", "OVA1", "B", "10:20:00"), ("a1", "OVA1", "B", "10:25:00"),  # starts as A ends: an overlap
        ("a1", "OVA1", "A", "11:00:30"),  # B ended last
        ("a1", "OVA1", "A", "12:00:00"),  # the same zone again
        ("b2", "OVA2", "A", "10:00:00"), ("b2", "OVA2", "A", "10:30:00"), ("b2", "OVA2", "A", "11:00:00"),
        ("b2", "OVA2", "B", "10:10:00"),  # within the stay in A
        ("b2", " CGV2", "C", "11:10:00"), ("b2", None, "C", "11:15:00"),  # A ended last; cargo by one ping
        ("c3", "OVA3", "B", "10:00:00"), ("c3", "OVA3", "A", "10:00:00"),
        ("c3", "OVA3", "C", "10:59:59"),  # both ended at once: the smaller zone
        (None, "OVA3", "A", "10:00:00"), (None, "OVA3", "B", "10:30:00"),
    ]])
    lookup = spark.createDataFrame([("CGV", "Cargovia", True), ("CGV", "Cargovia", True), ("OVA", "Orvendal Air", False)], schemas.AIRLINE_CODES)
    assert rows_of(movements.zone_transfers(pings, lookup)) == [("A", "C", 2, 1, 2, 10, 34.5), ("B", "A", 1, 0, 1, 35, 35.0)]


def test_outages_count_aircraft_at_their_edges(spark):
    state = lambda *icaos: position_payload([[i, None, None] for i in icaos])
    polls = position_polls_df(spark, [(f"2024-01-01 {t}", z, p) for t, z, p in [
        ("10:00:00", "Z", state("a", "b", None)), ("10:00:00", "Z", state("b", "c")),
        ("10:30:59", "Z", state("a", "b", "x")),  # 30 boundaries: no outage
        ("11:01:00", "Z", state("b", "B", "x")), ("11:01:00", "Z", state("b", "B", "x")),
        ("12:00:00", "Z", position_payload(None)),
        ("10:00:00", "Y", state("a")),
    ]])
    assert rows_of(feed.position_feed_outages(polls)) == [
        ("Z", at("2024-01-01 10:30:59"), _t("11:01"), 31, 3, 3, 2),
        ("Z", _t("11:01"), _t("12:00"), 59, 3, 0, 0),
    ]


def test_zones_are_cargo_heavy_above_the_overall_share_only(spark):
    # Overall 2 of 6 facts are cargo: one of three in A is just the share, one of one in B is above it.
    rows = [("A", 10, "Cargovia", True), ("A", 10, "Orvendal Air", False), ("A", 11, "Unknown", False),
            ("B", 10, "Cargovia", True), ("C", 10, "Brz", False), ("C", 10, "Unknown", False)]
    facts = spark.createDataFrame([(z, _t(f"{h}:30"), n, c) for z, h, n, c in rows], "source_zone string, visit_start timestamp_ntz, airline_name string, is_cargo boolean")
    found = marts.compare_cargo_and_passenger_zones(marts.airline_counts_by_hour(facts))
    assert rows_of(found) == [
        ("cargo", 10, 1, 1, 1, 1.0, 100.0, 1, "Cargovia"),
        ("passenger", 10, 2, 4, 1, 2.0, 80.0, 3, "Brz"),
        ("passenger", 11, 2, 1, 0, 0.5, 20.0, 0, None),
    ]


def test_changes_turn_the_old_facts_into_the_new(spark):
    columns = "icao24 string, visit_id long, callsign string, temperature_c double"
    old = spark.createDataFrame([("a", 1, "X", 1.0), ("a", 2, None, None), (None, 1, "X", 2.0), ("d", 1, "X", 0.0)], columns)
    new = spark.createDataFrame([("a", 1, "X ", 1.0), ("a", 2, None, None), (None, 1, "X", None), ("n", 1, None, None)], columns)
    found = changes.fact_changes(old, new)
    assert rows_of(found) == [("delete", "d", 1, "X", 0.0), ("insert", "n", 1, None, None), ("update", "a", 1, "X ", 1.0), ("update", None, 1, "X", None)]
    assert rows_of(changes.apply_changes(old, found)) == rows_of(new)
    assert changes.fact_changes(new, new).count() == 0
