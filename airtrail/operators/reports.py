"""Reports read from the facts and visits: recent visits, weather match quality and gaps, callsign splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtrail.operators.privacy import mask_identifiers
from airtrail.operators.weather import weather_distance_seconds
from airtrail.schemas import VISIT_FACT_COLUMNS

RECENT_LIMIT = 20


def recent_visits(facts: DataFrame, role: str, n: int = RECENT_LIMIT) -> DataFrame:
    """The ``n`` latest facts by visit_start, ranked from 1, read through the mask.

    Ties on start time are common (all pings of a snapshot share one time) and
    are broken by the unmasked icao24, zone, visit_id, callsign and country,
    NULLs last, so the result is the same under any partitioning. The limit is
    planned as a top-k, which keeps only ``n`` rows per task.
    """
    order = [
        F.col("visit_start").desc_nulls_last(),
        F.col("icao24").asc_nulls_last(),
        F.col("source_zone").asc_nulls_last(),
        F.col("visit_id").asc_nulls_last(),
        F.col("callsign").asc_nulls_last(),
        F.col("origin_country").asc_nulls_last(),
    ]
    top = facts.orderBy(*order).limit(n)
    ranked = top.withColumn("recent_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return mask_identifiers(ranked, role).select("recent_rank", *VISIT_FACT_COLUMNS)


def weather_match_quality(visits_weather: DataFrame) -> DataFrame:
    """Per zone: visits, how many found a reading, and the time distance to it."""
    distance = weather_distance_seconds(visits_weather)
    return visits_weather.groupBy("source_zone").agg(
        F.count(F.lit(1)).alias("visit_count"),
        F.count("weather_loaded_at").alias("matched_count"),
        F.count_if(F.col("weather_loaded_at").isNull()).alias("unmatched_count"),
        F.avg(distance).alias("avg_distance_seconds"),
        F.max(distance).cast("long").alias("max_distance_seconds"),
    )


# The position and weather feeds are polled every 15 minutes.
POLL_SECONDS = 15 * 60


def weather_gap_visits(visits_weather: DataFrame, poll_seconds: int = POLL_SECONDS) -> DataFrame:
    """Per zone and start date: visits whose nearest reading is over one poll away.

    Every visit counts (no top-one rule). A gap visit's nearest reading is more
    than ``poll_seconds`` second boundaries from its start, a sign that the
    zone's weather stopped reporting around it; a visit of a zone without any
    reading counts separately as unmatched.
    """
    distance = weather_distance_seconds(visits_weather)
    return visits_weather.groupBy("source_zone", F.to_date("visit_start").alias("visit_date")).agg(
        F.count(F.lit(1)).alias("visit_count"),
        F.count_if(distance > F.lit(poll_seconds)).alias("gap_visit_count"),
        F.count_if(F.col("weather_loaded_at").isNull()).alias("unmatched_count"),
        F.max(distance).cast("long").alias("max_distance_seconds"),
    )


def callsign_changes_by_zone(visits: DataFrame) -> DataFrame:
    """Per zone: sessions, the visit rows they split into, and why they split.

    A session is one (icao24, source_zone, visit_id). It splits into one visit
    row per distinct (callsign, origin_country); ``changed_callsign_sessions``
    had more than one non-NULL callsign, ``missing_callsign_sessions`` had
    pings without one. ``extra_visit_rows`` is how many more visit rows the
    split gives than there are sessions. The session grouping reuses the
    visits' (icao24, source_zone) partitioning, and the zone totals combine
    map-side.
    """
    per_session = visits.groupBy("icao24", "source_zone", "visit_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("callsign").alias("_callsigns"),
        F.max(F.col("callsign").isNull()).alias("_missing"),
    )
    per_zone = per_session.groupBy("source_zone").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.sum("_rows").cast("long").alias("visit_row_count"),
        F.count_if(F.col("_rows") > 1).alias("split_session_count"),
        F.count_if(F.col("_callsigns") > 1).alias("changed_callsign_sessions"),
        F.count_if(F.col("_missing")).alias("missing_callsign_sessions"),
    )
    return per_zone.withColumn(
        "extra_visit_rows", (F.col("visit_row_count") - F.col("session_count")).cast("long")
    )
