"""Per-aircraft activity summaries and approximate per-zone statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error is about 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def aircraft_activity(visits: DataFrame) -> DataFrame:
    """Per icao24 (NULL a value of its own): first/last ping, pings, zones, sessions, callsigns.

    Visits are numbered from 1 in each zone, so the largest number is the zone's count of sessions. It is
    taken from one row of each zone, which leaves callsigns as the only values to count distinctly.
    """
    per_callsign = visits.groupBy("icao24", "source_zone", "callsign").agg(
        F.min("visit_start").alias("_first"),
        F.max("visit_end").alias("_last"),
        F.sum("ping_count").alias("_pings"),
        F.max("visit_id").alias("_sessions"),
    )
    latest_first = Window.partitionBy("icao24", "source_zone").orderBy(F.desc("_sessions"))
    ranked = per_callsign.withColumn("_of_zone", F.row_number().over(latest_first) == 1)
    return ranked.groupBy("icao24").agg(
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
        F.sum("_pings").cast("long").alias("ping_count"),
        F.count_if(F.col("_of_zone") & F.col("source_zone").isNotNull()).alias("zone_count"),
        F.sum(F.when(F.col("_of_zone"), F.col("_sessions"))).cast("long").alias("session_count"),
        F.count_distinct("callsign").alias("callsign_count"),
    )


def multi_zone_aircraft(visits: DataFrame) -> DataFrame:
    """Aircraft whose visits span at least two zones, with zone, visit and session counts.

    Visits are numbered from 1 in each zone, so the largest number is the zone's count of sessions.
    """
    per_zone = visits.groupBy("icao24", "source_zone").agg(
        F.count(F.lit(1)).alias("_visits"),
        F.max("visit_id").alias("_sessions"),
        F.min("visit_start").alias("_first"),
        F.max("visit_start").alias("_last"),
    )
    per_aircraft = per_zone.groupBy("icao24").agg(
        F.count("source_zone").alias("zone_count"),
        F.sum("_visits").cast("long").alias("visit_count"),
        F.sum("_sessions").cast("long").alias("session_count"),
        F.min("_first").alias("first_visit_start"),
        F.max("_last").alias("last_visit_start"),
    )
    return per_aircraft.where(F.col("zone_count") >= 2)


def approx_distinct_aircraft_by_zone_day(pings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per (zone, load date): exact ping count and a sketch estimate of distinct aircraft."""
    return pings.groupBy("source_zone", F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("exact_pings"),
        F.approx_count_distinct("icao24", rsd).cast("double").alias("aircraft_estimate"),
    )


def approx_duration_quantiles_by_zone(visits: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per zone: exact visit count and sketch estimates of the median and 90th percentile duration."""
    grouped = visits.groupBy("source_zone").agg(
        F.count(F.lit(1)).alias("visit_count"),
        F.percentile_approx("duration_minutes", [0.5, 0.9], accuracy).alias("_q"),
    )
    return grouped.select(
        "source_zone",
        "visit_count",
        F.col("_q")[0].cast("long").alias("p50_duration_minutes"),
        F.col("_q")[1].cast("long").alias("p90_duration_minutes"),
    )
