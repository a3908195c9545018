"""Sketch-based reports against exact answers computed with Spark."""

import math

from pyspark.sql import functions as F

from airtrail.plans import inputs, jobs


def test_distinct_aircraft_within_five_percent(spark, sf001):
    estimate = {(r[0], r[1]): (r[2], r[3]) for r in jobs.approx_distinct_aircraft_by_zone_day(spark, sf001).collect()}
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in inputs.pings(spark, sf001)
        .groupBy("source_zone", F.to_date("loaded_at"))
        .agg(F.count(F.lit(1)), F.count_distinct("icao24"))
        .collect()
    }
    assert estimate.keys() == exact.keys()
    for key, (pings, est) in estimate.items():
        assert pings == exact[key][0]
        assert abs(est - exact[key][1]) <= 0.05 * exact[key][1]


def test_duration_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r[0]: r for r in jobs.approx_duration_quantiles_by_zone(spark, sf001).collect()}
    durations = {}
    for r in inputs.visits(spark, sf001).select("source_zone", "duration_minutes").collect():
        durations.setdefault(r[0], []).append(r[1])
    assert got.keys() == durations.keys()
    for zone, values in durations.items():
        values.sort()
        v = len(values)
        assert got[zone]["visit_count"] == v
        for q, col in ((0.5, "p50_duration_minutes"), (0.9, "p90_duration_minutes")):
            target, slack = math.ceil(q * v), math.ceil(0.01 * v)
            allowed = {values[p - 1] for p in range(max(1, target - slack), min(v, target + slack) + 1)}
            assert got[zone][col] in allowed
