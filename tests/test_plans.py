"""Physical-plan checks: JVM-only batch plans, no pair explosion, one parse, pruned scans."""

import re

import pytest

from airtrail.plans import jobs

BATCH = [
    "stage_pings", "build_visits", "attach_nearest_weather", "keep_closest_visit", "attach_airline",
    "hourly_traffic", "zone_cargo_share", "recent_visits", "assign_zones", "overlapping_zones",
    "feed_volume_by_zone_day", "repeated_polls", "late_position_polls", "aircraft_activity",
    "pings_outside_polled_zone", "traffic_by_weather_band", "weather_gap_visits", "callsign_changes_by_zone",
    "airline_hourly_profile",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_batch_plans_stay_in_the_jvm_and_never_pair_everything(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                     "BroadcastNestedLoopJoin"):
        assert operator not in plan, operator


def test_payloads_are_parsed_once_per_report(spark, sf0001):
    plan = plan_of(jobs.hourly_traffic(spark, sf0001))
    assert len(re.findall(r"Generate explode\(variant_get", plan)) == 1


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_of(jobs.tag_weather_sites(spark, sf0001))
    weather_scans = [line for line in plan.splitlines() if "weather_polls" in line and "FileScan" in line]
    assert weather_scans and all("raw_payload" not in line for line in weather_scans)


def test_visit_windows_are_partitioned(spark, sf0001):
    plan = plan_of(jobs.attach_nearest_weather(spark, sf0001))
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows
    for line in windows:
        assert not re.search(r"\], \[\], \[", line), line
