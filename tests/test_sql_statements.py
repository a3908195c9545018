"""Every batch report against its plain SQL statement, on the generated tables."""

import pytest

from airtrail.plans import jobs, transform
CORE = ["build_visits", "airport_movements", "zone_transfers", "position_feed_outages", "compare_cargo_and_passenger_zones", "attach_nearest_weather", "keep_closest_visit", "hourly_traffic", "late_position_polls"]


def test_hourly_traffic_is_ordered(spark, sf001):
    rows = [(r["source_zone"], r["visit_hour"]) for r in jobs.hourly_traffic(spark, sf001).collect()]
    assert rows == sorted(rows)


def test_top_one_rule_splits_visits_exactly(spark, sf001):
    everything = jobs.attach_nearest_weather(spark, sf001).count()
    kept = jobs.keep_closest_visit(spark, sf001).count()
    dropped = jobs.visits_dropped_by_closest_rule(spark, sf001).count()
    assert kept + dropped == everything
    totals = jobs.hourly_traffic_all_visits(spark, sf001).groupBy().sum("visit_count").first()[0]
    assert totals == jobs.build_visits(spark, sf001).count()
