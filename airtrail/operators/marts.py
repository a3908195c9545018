"""Marts built from visit facts: hourly traffic, cargo share and their views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtrail.functions.rounding import share_pct_half_even, share_pct_half_up
from airtrail.functions.timeutil import truncate_hour
from airtrail.operators.airlines import UNKNOWN_AIRLINE
from airtrail.schemas import HOURLY_TRAFFIC_COLUMNS


def hourly_traffic_unordered(facts: DataFrame) -> DataFrame:
    """Per (source_zone, start hour): counts, cargo share and means.

    A visit counts only in its start hour and hours without visits have no
    row. The share rounds halves away from zero; means skip NULLs.
    """
    grouped = facts.groupBy("source_zone", truncate_hour("visit_start").alias("visit_hour")).agg(
        F.count(F.lit(1)).alias("visit_count"),
        F.count_if(F.col("is_cargo")).alias("cargo_visit_count"),
        F.avg("duration_minutes").alias("avg_duration_minutes"),
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.avg("wind_speed_kmh").alias("avg_wind_speed_kmh"),
    )
    return grouped.withColumn(
        "cargo_share_pct", share_pct_half_up(F.col("cargo_visit_count"), F.col("visit_count"))
    ).select(*HOURLY_TRAFFIC_COLUMNS)


_AVERAGED = {
    "avg_duration_minutes": "duration_minutes",
    "avg_temperature_c": "temperature_c",
    "avg_wind_speed_kmh": "wind_speed_kmh",
}


def hourly_traffic_partials(facts: DataFrame, *keys: str) -> DataFrame:
    """Mergeable hourly sums per (keys..., source_zone, visit_hour).

    Counts and sums with the number of non-NULL values behind each mean, so
    partials of disjoint fact sets add up to the partials of their union and
    ``hourly_traffic_from_partials`` turns any such sum into the hourly mart.
    """
    sums = []
    for value in _AVERAGED.values():
        sums += [F.sum(value).alias(f"sum_{value}"), F.count(value).alias(f"n_{value}")]
    return facts.groupBy(*keys, "source_zone", truncate_hour("visit_start").alias("visit_hour")).agg(
        F.count(F.lit(1)).alias("visit_count"),
        F.count_if(F.col("is_cargo")).alias("cargo_visit_count"),
        *sums,
    )


def hourly_traffic_from_partials(partials: DataFrame) -> DataFrame:
    """The hourly mart from partial sums: counts add up, means are sum over count."""
    sums = []
    for value in _AVERAGED.values():
        sums += [F.sum(f"sum_{value}").alias(f"sum_{value}"), F.sum(f"n_{value}").alias(f"n_{value}")]
    totals = partials.groupBy("source_zone", "visit_hour").agg(
        F.sum("visit_count").cast("long").alias("visit_count"),
        F.sum("cargo_visit_count").cast("long").alias("cargo_visit_count"),
        *sums,
    )
    means = [
        F.when(F.col(f"n_{value}") > 0, F.col(f"sum_{value}").cast("double") / F.col(f"n_{value}")).alias(name)
        for name, value in _AVERAGED.items()
    ]
    return totals.select(
        "source_zone",
        "visit_hour",
        "visit_count",
        "cargo_visit_count",
        share_pct_half_up(F.col("cargo_visit_count"), F.col("visit_count")).alias("cargo_share_pct"),
        *means,
    ).select(*HOURLY_TRAFFIC_COLUMNS)


def hourly_traffic(facts: DataFrame) -> DataFrame:
    """``hourly_traffic_unordered`` sorted by source_zone, then visit_hour."""
    return hourly_traffic_unordered(facts).orderBy("source_zone", "visit_hour")


def zone_cargo_share(hourly: DataFrame) -> DataFrame:
    """Per zone: summed visit and cargo counts and their ratio (halves to even).

    A ratio of sums, not a mean of hourly shares.
    """
    totals = hourly.groupBy("source_zone").agg(
        F.sum("visit_count").cast("long").alias("visit_count"),
        F.sum("cargo_visit_count").cast("long").alias("cargo_visit_count"),
    )
    return totals.withColumn(
        "cargo_share_pct", share_pct_half_even(F.col("cargo_visit_count"), F.col("visit_count"))
    )


def traffic_series(hourly: DataFrame) -> DataFrame:
    """The (visit_hour, source_zone, visit_count) series behind the traffic chart."""
    return hourly.select("visit_hour", "source_zone", "visit_count")


def busiest_hour_by_zone(hourly: DataFrame) -> DataFrame:
    """Each zone's start hour with the most visits; the earliest wins a tie."""
    best = hourly.groupBy("source_zone").agg(
        F.min(
            F.struct(
                (-F.col("visit_count")).alias("neg_count"),
                F.col("visit_hour").alias("visit_hour"),
                F.col("visit_count").alias("visit_count"),
                F.col("cargo_visit_count").alias("cargo_visit_count"),
            )
        ).alias("_b")
    )
    return best.select("source_zone", "_b.visit_hour", "_b.visit_count", "_b.cargo_visit_count")


def daily_traffic_by_zone(facts: DataFrame) -> DataFrame:
    """Per (zone, calendar date of visit_start): visits, cargo, aircraft, mean duration."""
    return facts.groupBy("source_zone", F.to_date("visit_start").alias("visit_date")).agg(
        F.count(F.lit(1)).alias("visit_count"),
        F.count_if(F.col("is_cargo")).alias("cargo_visit_count"),
        F.count_distinct("icao24").alias("aircraft_count"),
        F.avg("duration_minutes").alias("avg_duration_minutes"),
    )


def traffic_by_hour_of_day(facts: DataFrame) -> DataFrame:
    """Per (zone, hour 0-23 of visit_start) over all days: counts, share, active days."""
    grouped = facts.groupBy("source_zone", F.hour("visit_start").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("visit_count"),
        F.count_if(F.col("is_cargo")).alias("cargo_visit_count"),
        F.count_distinct(F.to_date("visit_start")).alias("days_active"),
    )
    return grouped.select(
        "source_zone",
        F.col("hour_of_day").cast("int").alias("hour_of_day"),
        "visit_count",
        "cargo_visit_count",
        share_pct_half_up(F.col("cargo_visit_count"), F.col("visit_count")).alias("cargo_share_pct"),
        "days_active",
    )


def visit_duration_by_zone(facts: DataFrame) -> DataFrame:
    """Per zone: visit count, duration min/max/mean, mean pings, single-ping visits."""
    return facts.groupBy("source_zone").agg(
        F.count(F.lit(1)).alias("visit_count"),
        F.min("duration_minutes").alias("min_duration_minutes"),
        F.max("duration_minutes").alias("max_duration_minutes"),
        F.avg("duration_minutes").alias("avg_duration_minutes"),
        F.avg("ping_count").alias("avg_ping_count"),
        F.count_if(F.col("ping_count") == 1).alias("single_ping_visits"),
    )


def airline_mix_by_zone(facts: DataFrame) -> DataFrame:
    """Per (zone, airline, cargo flag): facts, aircraft and share of the zone's facts."""
    per_airline = facts.groupBy("source_zone", "airline_name", "is_cargo").agg(
        F.count(F.lit(1)).alias("visit_count"),
        F.count_distinct("icao24").alias("aircraft_count"),
    )
    zone_total = F.sum("visit_count").over(Window.partitionBy("source_zone"))
    return per_airline.withColumn(
        "share_pct", F.lit(100.0) * F.col("visit_count") / zone_total
    )


def airline_hourly_profile(facts: DataFrame) -> DataFrame:
    """Per (zone, airline, cargo flag, hour 0-23 of visit_start): facts and aircraft.

    ``hour_share_pct`` is the hour's share of that airline's facts in the zone,
    so cargo and passenger airlines' daily timing compare on one scale. The
    share's window runs over at most 24 rows per airline and zone.
    """
    per_hour = facts.groupBy(
        "source_zone", "airline_name", "is_cargo", F.hour("visit_start").cast("int").alias("hour_of_day")
    ).agg(
        F.count(F.lit(1)).alias("visit_count"),
        F.count_distinct("icao24").alias("aircraft_count"),
    )
    airline_total = F.sum("visit_count").over(Window.partitionBy("source_zone", "airline_name", "is_cargo"))
    return per_hour.withColumn("hour_share_pct", F.lit(100.0) * F.col("visit_count") / airline_total)


def top_airlines_by_zone(mix: DataFrame, k: int = 3, unknown: str = "Unknown") -> DataFrame:
    """The ``k`` recognized airlines with most facts per zone, ranked from 1."""
    order = Window.partitionBy("source_zone").orderBy(
        F.col("visit_count").desc(), F.col("airline_name").asc(), F.col("is_cargo").asc()
    )
    ranked = mix.where(F.col("airline_name") != F.lit(unknown)).withColumn(
        "airline_rank", F.row_number().over(order)
    )
    return ranked.where(F.col("airline_rank") <= k).select(
        "source_zone", F.col("airline_rank").cast("int"), "airline_name", "is_cargo", "visit_count"
    )


def unknown_airline_prefixes(facts: DataFrame, unknown: str = "Unknown") -> DataFrame:
    """Per callsign prefix of unmatched facts: visits, aircraft and an example callsign."""
    return facts.where(F.col("airline_name") == F.lit(unknown)).groupBy("callsign_prefix").agg(
        F.count(F.lit(1)).alias("visit_count"),
        F.count_distinct("icao24").alias("aircraft_count"),
        F.min("callsign").alias("example_callsign"),
    )


def visibility_band(visibility_m):
    """fog < 1 km <= mist < 5 km <= haze < 10 km <= clear; NULL is 'unknown'."""
    v = F.col(visibility_m) if isinstance(visibility_m, str) else visibility_m
    return (
        F.when(v.isNull(), "unknown")
        .when(v < 1000, "fog")
        .when(v < 5000, "mist")
        .when(v < 10000, "haze")
        .otherwise("clear")
    )


def wind_band(wind_speed_kmh):
    """calm < 20 km/h <= breezy < 40 km/h <= windy; NULL is 'unknown'."""
    w = F.col(wind_speed_kmh) if isinstance(wind_speed_kmh, str) else wind_speed_kmh
    return F.when(w.isNull(), "unknown").when(w < 20, "calm").when(w < 40, "breezy").otherwise("windy")


def traffic_by_weather_band(facts: DataFrame) -> DataFrame:
    """Per (zone, visibility band, wind band) of the nearest reading: visits, cargo, share, duration."""
    grouped = facts.groupBy(
        "source_zone",
        visibility_band("visibility_m").alias("visibility_band"),
        wind_band("wind_speed_kmh").alias("wind_band"),
    ).agg(
        F.count(F.lit(1)).alias("visit_count"),
        F.count_if(F.col("is_cargo")).alias("cargo_visit_count"),
        F.avg("duration_minutes").alias("avg_duration_minutes"),
    )
    return grouped.select(
        "source_zone",
        "visibility_band",
        "wind_band",
        "visit_count",
        "cargo_visit_count",
        share_pct_half_up(F.col("cargo_visit_count"), F.col("visit_count")).alias("cargo_share_pct"),
        "avg_duration_minutes",
    )


def ground_activity_by_zone_hour(pings: DataFrame) -> DataFrame:
    """Per (zone, hour of load time): pings on the ground, airborne and unknown, and grounded aircraft."""
    return pings.groupBy("source_zone", truncate_hour("loaded_at").alias("ping_hour")).agg(
        F.count(F.lit(1)).alias("ping_count"),
        F.count_if(F.col("on_ground")).alias("ground_pings"),
        F.count_if(~F.col("on_ground")).alias("airborne_pings"),
        F.count_if(F.col("on_ground").isNull()).alias("unknown_pings"),
        F.count_distinct(F.when(F.col("on_ground"), F.col("icao24"))).alias("grounded_aircraft"),
    )


def airline_counts_by_hour(facts: DataFrame) -> DataFrame:
    """Facts and cargo facts per zone, airline and hour of day: few rows, however many facts there are."""
    return facts.groupBy("source_zone", "airline_name", F.hour("visit_start").alias("hour_of_day")).agg(
        F.count("*").alias("n"), F.count_if("is_cargo").alias("cargo")
    )


def compare_cargo_and_passenger_zones(counts: DataFrame) -> DataFrame:
    """Volume, timing and airline mix of cargo-heavy zones against the others, by hour of day.

    `counts` is from `airline_counts_by_hour`. A zone is cargo-heavy if its share of cargo facts is above
    the share among all facts. Both are compared as whole-number products, so no rounding decides.
    """
    exact = lambda column: F.sum(column).cast("decimal(19,0)")
    whole = counts.agg(exact("n").alias("all_n"), exact("cargo").alias("all_cargo"))
    zones = counts.groupBy("source_zone").agg(exact("n").alias("zone_n"), exact("cargo").alias("zone_cargo"))
    heavy = F.col("zone_cargo") * whole.select("all_n").scalar() > whole.select("all_cargo").scalar() * F.col("zone_n")
    grouped = zones.select(F.col("source_zone").alias("zone"), F.when(heavy, "cargo").otherwise("passenger").alias("zone_group"))
    rows = counts.join(grouped, counts["source_zone"].eqNullSafe(grouped["zone"]))
    sizes = rows.groupBy("zone_group").agg(F.count_distinct(F.struct("source_zone")).alias("zone_count"), F.sum("n").alias("group_n"))
    named = F.when(F.col("airline_name") != UNKNOWN_AIRLINE, F.struct((-F.col("n")).alias("rank"), F.col("airline_name").alias("name")))
    per_airline = rows.groupBy("zone_group", "hour_of_day", "airline_name").agg(F.sum("n").alias("n"), F.sum("cargo").alias("cargo"))
    hours = per_airline.groupBy("zone_group", "hour_of_day").agg(
        F.sum("n").alias("visit_count"), F.sum("cargo").alias("cargo_visit_count"), F.count(named).alias("airline_count"), F.min(named)["name"].alias("top_airline")
    )
    return hours.join(sizes, "zone_group").select(
        "zone_group",
        "hour_of_day",
        "zone_count",
        "visit_count",
        "cargo_visit_count",
        (F.col("visit_count") / F.col("zone_count")).alias("visits_per_zone"),
        (100.0 * F.col("visit_count") / F.col("group_n")).alias("hour_share_pct"),
        "airline_count",
        "top_airline",
    )
