"""Batch reports, each a function of (session, folder of input tables).

The folder holds ``position_polls``, ``weather_polls``, ``zone_boxes`` and
``airline_codes`` as Parquet. Every function returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtrail.operators import activity, callsigns, feed, marts, movements, privacy, reports, sessions, staging, weather, zones
from airtrail.plans import inputs
from airtrail.session import shared_root, use_utc
from airtrail.sources import tables
from airtrail.sources.catalog import publish_table
from airtrail.sources.zones import tag_weather_sites as _tag_weather_sites


# Staging ---------------------------------------------------------------------


def explode_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per aircraft state of every position snapshot, with index and slot count."""
    return staging.explode_states(inputs.position_polls(spark, tables_dir))


def stage_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every aircraft state typed as a ping."""
    return inputs.pings(spark, tables_dir)


def stage_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weather snapshot typed as a reading, untagged ones tagged by site."""
    return inputs.readings(spark, tables_dir)


def tag_weather_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each weather snapshot with the zone its request point names."""
    use_utc(spark)
    return _tag_weather_sites(tables.read_weather_polls(spark, tables_dir), tables.read_zone_boxes(spark, tables_dir))


def load_airlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the airline lookup as ``staging.airlines``; a repeated callsign prefix publishes nothing."""
    lookup = inputs.airlines(spark, tables_dir)
    return spark.table(publish_table(lookup, "staging", "airlines"))


# Sessions --------------------------------------------------------------------


def ping_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct ping time per aircraft and zone with the gap to the previous one."""
    return sessions.ping_gaps(inputs.pings(spark, tables_dir))


def flag_visit_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ping times that start a visit under the 30-minute boundary rule."""
    return sessions.flag_visit_starts(inputs.pings(spark, tables_dir))


def number_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit numbers per aircraft and zone as a running count of visit starts."""
    return sessions.number_visits(inputs.pings(spark, tables_dir))


def build_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per aircraft, callsign, country, zone and visit number."""
    return inputs.visits(spark, tables_dir)


def build_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per aircraft and zone before the callsign split."""
    return sessions.build_sessions(inputs.pings(spark, tables_dir))


# Weather and facts -------------------------------------------------------------


def attach_nearest_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit with its zone's nearest reading in time."""
    return inputs.visits_weather(spark, tables_dir)


def keep_closest_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One visit per aircraft and visit number: the one nearest its reading."""
    return weather.keep_closest_visit(inputs.visits_weather(spark, tables_dir))


def visits_dropped_by_closest_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits that the top-one rule removes.

    The rule's winners are joined back to every visit, so the visits with
    weather are written once to the shared checkpoint folder and read twice,
    instead of parsing and sessionizing the feed twice.
    """
    shared_root(spark)
    return weather.visits_dropped_by_closest_rule(inputs.visits_weather(spark, tables_dir).checkpoint())


def attach_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visit facts: kept visits with weather and airline."""
    return inputs.visit_facts(spark, tables_dir)


def visit_facts_all_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of every visit, without the top-one rule."""
    return inputs.visit_facts_all_visits(spark, tables_dir)


# Marts -----------------------------------------------------------------------


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, cargo share and means per zone and start hour, ordered."""
    return marts.hourly_traffic(inputs.visit_facts(spark, tables_dir))


def hourly_traffic_all_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly traffic over every visit, without the top-one rule, ordered."""
    return marts.hourly_traffic(inputs.visit_facts_all_visits(spark, tables_dir))


def zone_cargo_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-zone cargo share as a ratio of summed hourly counts."""
    return marts.zone_cargo_share(marts.hourly_traffic_unordered(inputs.visit_facts(spark, tables_dir)))


def zone_cargo_share_all_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-zone cargo share over every visit."""
    return marts.zone_cargo_share(marts.hourly_traffic_unordered(inputs.visit_facts_all_visits(spark, tables_dir)))


def traffic_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly visit series per zone behind the traffic chart."""
    return marts.traffic_series(marts.hourly_traffic_unordered(inputs.visit_facts(spark, tables_dir)))


def busiest_hour_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone's start hour with the most visits."""
    return marts.busiest_hour_by_zone(marts.hourly_traffic_unordered(inputs.visit_facts(spark, tables_dir)))


def daily_traffic_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily visits, cargo visits, aircraft and mean duration per zone."""
    return marts.daily_traffic_by_zone(inputs.visit_facts(spark, tables_dir))


def traffic_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and cargo share per zone and hour of day over all days."""
    return marts.traffic_by_hour_of_day(inputs.visit_facts(spark, tables_dir))


def visit_duration_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration and ping-count summary per zone."""
    return marts.visit_duration_by_zone(inputs.visit_facts(spark, tables_dir))


def airline_mix_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, aircraft and share per airline in each zone."""
    return marts.airline_mix_by_zone(inputs.visit_facts(spark, tables_dir))


def top_airlines_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three recognized airlines with most facts per zone."""
    return marts.top_airlines_by_zone(marts.airline_mix_by_zone(inputs.visit_facts(spark, tables_dir)))


def unknown_airline_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per callsign prefix that matches no airline."""
    return marts.unknown_airline_prefixes(inputs.visit_facts_all_visits(spark, tables_dir))


def weather_match_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone: visits that found a reading and how far away it was."""
    return reports.weather_match_quality(inputs.visits_weather(spark, tables_dir))


# Reader views ----------------------------------------------------------------


def mask_identifiers(spark: SparkSession, tables_dir: str, role: str = "REPORTER") -> DataFrame:
    """Publish the visit facts as a non-administrator reads them, as ``marts.visit_facts_masked``."""
    masked = privacy.mask_identifiers(inputs.visit_facts(spark, tables_dir), role)
    return spark.table(publish_table(masked, "marts", "visit_facts_masked"))


def mask_identifiers_admin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit facts as the administrator reads them: unmasked."""
    return privacy.mask_identifiers(inputs.visit_facts(spark, tables_dir), privacy.ADMIN_ROLE)


def recent_visits(spark: SparkSession, tables_dir: str, role: str = "REPORTER") -> DataFrame:
    """The 20 latest facts, masked for a reporting reader."""
    return reports.recent_visits(inputs.visit_facts(spark, tables_dir), role)


def recent_visits_admin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 latest facts for the administrator."""
    return reports.recent_visits(inputs.visit_facts(spark, tables_dir), privacy.ADMIN_ROLE)


# Feed quality and activity -----------------------------------------------------


def aircraft_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State and aircraft counts of every raw position snapshot."""
    return feed.aircraft_per_snapshot(inputs.position_polls(spark, tables_dir))


def feed_volume_by_zone_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw position feed volume per zone and load date."""
    return feed.feed_volume_by_zone_day(inputs.position_polls(spark, tables_dir))


def repeated_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw position rows landed more than once."""
    return feed.repeated_polls(inputs.position_polls(spark, tables_dir))


def late_position_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that arrived after a newer non-empty snapshot."""
    return feed.late_position_polls(tables.with_file_position(inputs.position_polls(spark, tables_dir)))


def pings_outside_polled_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone: pings outside the polled zone's box or without a position."""
    return zones.pings_outside_polled_zone(inputs.pings(spark, tables_dir), tables.read_zone_boxes(spark, tables_dir))


def assign_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings assigned to every zone box that contains them."""
    return zones.assign_zones(inputs.pings(spark, tables_dir), tables.read_zone_boxes(spark, tables_dir))


def overlapping_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of zones whose boxes intersect."""
    use_utc(spark)
    return zones.overlapping_zones(tables.read_zone_boxes(spark, tables_dir))


def weather_coverage_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading counts, span, longest gap and site flag per zone."""
    return feed.weather_coverage_by_zone(inputs.readings(spark, tables_dir), tables.read_zone_boxes(spark, tables_dir))


def hourly_weather_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings summarised per zone and hour."""
    return feed.hourly_weather_by_zone(inputs.readings(spark, tables_dir))


def aircraft_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-aircraft first and last ping, pings, zones, sessions and callsigns."""
    return activity.aircraft_activity(inputs.visits(spark, tables_dir))


def multi_zone_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft seen in more than one zone."""
    return activity.multi_zone_aircraft(inputs.visits(spark, tables_dir))


def approx_distinct_aircraft_by_zone_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct aircraft per zone and day."""
    return activity.approx_distinct_aircraft_by_zone_day(inputs.pings(spark, tables_dir))


def approx_duration_quantiles_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile visit duration per zone."""
    return activity.approx_duration_quantiles_by_zone(inputs.visits(spark, tables_dir))


# Weather effect and airport activity --------------------------------------------


def traffic_by_weather_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and cargo share per zone under each visibility and wind band."""
    return marts.traffic_by_weather_band(inputs.visit_facts(spark, tables_dir))


def ground_activity_by_zone_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ground, airborne and unknown pings per zone and hour."""
    return marts.ground_activity_by_zone_hour(inputs.pings(spark, tables_dir))


def weather_gap_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per zone and day whose nearest weather reading is more than one poll away."""
    return reports.weather_gap_visits(inputs.visits_weather(spark, tables_dir))


def callsign_changes_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per zone that split into several visit rows by callsign or country."""
    return reports.callsign_changes_by_zone(inputs.visits(spark, tables_dir))


def airline_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit facts per zone, airline and hour of day, with each hour's share of the airline's visits."""
    return marts.airline_hourly_profile(inputs.visit_facts(spark, tables_dir))


# Movements between and within airports, feed outages --------------------------------


def airport_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing and takeoff that pings show within a visit."""
    return movements.airport_movements(inputs.pings(spark, tables_dir))


def zone_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft that leave one zone and appear next in another, per pair of zones."""
    return movements.zone_transfers(inputs.pings(spark, tables_dir), tables.read_airline_codes(spark, tables_dir))


def position_feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times without position rows of a zone that are long enough to cut visits in two."""
    return feed.position_feed_outages(inputs.position_polls(spark, tables_dir))


def compare_cargo_and_passenger_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, timing and airline mix of cargo-heavy zones against passenger-heavy ones.

    The facts are counted once into the shared checkpoint folder, as the counts are read several times.
    """
    shared_root(spark)
    return marts.compare_cargo_and_passenger_zones(marts.airline_counts_by_hour(inputs.visit_facts(spark, tables_dir)).checkpoint())


# Airlines, timetables, maps and audits ----------------------------------------------


def recover_airlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airline of visits without a callsign, from the same aircraft's nearest other visit."""
    return callsigns.recover_airlines(inputs.visits(spark, tables_dir), inputs.airlines(spark, tables_dir))


def infer_timetable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flights of each zone with their days, usual time and punctuality."""
    return callsigns.infer_timetable(inputs.visits(spark, tables_dir))


def traffic_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per map cell at seven levels of detail."""
    return zones.traffic_map(inputs.pings(spark, tables_dir))


def audit_identifier_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible columns by which a reader of the masked facts can still follow an aircraft."""
    return privacy.audit_identifier_mask(inputs.visit_facts(spark, tables_dir))


def weather_effect_on_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the number of aircraft at each airport changes with each weather measurement."""
    return weather.weather_effect_on_traffic(inputs.position_polls(spark, tables_dir), inputs.readings(spark, tables_dir))
