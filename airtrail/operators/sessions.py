"""Sessionization: pings -> visits per aircraft and zone.

A visit is a run of one aircraft's ping times in one zone where no gap between
consecutive distinct times exceeds ``gap_minutes`` minute boundaries. Visits
are numbered from 1 per (icao24, source_zone) in time order, then split by
callsign and country, so one session can give several visit rows.

Plan shape: ping rows are shuffled once, by aircraft, zone and load day, so the
pings of a hot key (such as a NULL aircraft address shared by many states)
spread over as many tasks as there are days. There they shrink to runs, and
only those are shuffled again, to number visits across days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtrail.functions.timeutil import minute_boundaries

GAP_MINUTES = 30
AIRCRAFT_ZONE = ["icao24", "source_zone"]


def distinct_ping_times(pings: DataFrame) -> DataFrame:
    """One row per distinct (icao24, source_zone, loaded_at) with its ping count."""
    return pings.groupBy("icao24", "source_zone", "loaded_at").agg(
        F.count(F.lit(1)).alias("ping_rows")
    )


def _time_order() -> Window:
    return Window.partitionBy(*AIRCRAFT_ZONE).orderBy("loaded_at")


def ping_gaps(pings: DataFrame) -> DataFrame:
    """Each distinct ping time with the previous time and the minute-boundary gap."""
    times = distinct_ping_times(pings)
    previous = F.lag("loaded_at").over(_time_order())
    return times.select(
        "icao24", "source_zone", "loaded_at", "ping_rows", previous.alias("previous_loaded_at")
    ).withColumn(
        "minutes_since_previous", minute_boundaries("previous_loaded_at", "loaded_at")
    )


def _start_flag(minutes_col: str, gap_minutes: int):
    gap = F.col(minutes_col)
    return F.when(gap.isNull() | (gap > F.lit(gap_minutes)), F.lit(1)).otherwise(F.lit(0))


def flag_visit_starts(pings: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Mark ping times that start a visit: first time, or gap above ``gap_minutes``."""
    return ping_gaps(pings).select(
        "icao24",
        "source_zone",
        "loaded_at",
        "minutes_since_previous",
        _start_flag("minutes_since_previous", gap_minutes).alias("is_new_visit"),
    )


def number_visits(pings: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Each distinct ping time with its visit number: a running count of starts."""
    gaps = ping_gaps(pings).withColumn(
        "is_new_visit", _start_flag("minutes_since_previous", gap_minutes)
    )
    running = _time_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return gaps.select(
        "icao24",
        "source_zone",
        "loaded_at",
        "ping_rows",
        F.sum("is_new_visit").over(running).cast("long").alias("visit_id"),
    )


def day_runs(pings: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Pings combined per aircraft and zone, load day, run of times in that day, callsign and country.

    A run ends where the next ping is more than ``gap_minutes`` later, and at midnight.
    """
    located = pings.select(*AIRCRAFT_ZONE, F.to_date("loaded_at").alias("load_day"), "loaded_at", "callsign", "origin_country")
    order = Window.partitionBy(*AIRCRAFT_ZONE, "load_day").orderBy("loaded_at")
    minutes = minute_boundaries(F.lag("loaded_at").over(order), F.col("loaded_at"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = located.withColumn("_start", F.when(minutes > gap_minutes, 1).otherwise(0))
    return starts.withColumn("_run", F.sum("_start").over(running)).groupBy(
        *AIRCRAFT_ZONE, "load_day", "_run", "callsign", "origin_country"
    ).agg(
        F.min("loaded_at").alias("run_start"), F.max("loaded_at").alias("run_end"), F.count(F.lit(1)).alias("ping_count")
    ).drop("_run")


def number_runs(runs: DataFrame, gap_minutes: int = GAP_MINUTES, earlier: DataFrame | None = None) -> DataFrame:
    """Runs of pings with their ``visit_id``; runs that no gap above ``gap_minutes`` separates share one.

    Going through an aircraft's runs in one zone by their start, the latest end so far tells whether a run
    goes on with the visit before it. ``earlier`` holds numbered runs of earlier days, from which the
    numbering goes on.
    """
    runs = runs.withColumn("_visits", F.lit(1).cast("long"))
    if earlier is not None:
        so_far = earlier.groupBy(*AIRCRAFT_ZONE).agg(
            F.max("run_end").alias("run_start"), F.max("run_end").alias("run_end"), F.max("visit_id").alias("_visits")
        )
        runs = runs.unionByName(so_far, allowMissingColumns=True)
    order = Window.partitionBy(*AIRCRAFT_ZONE).orderBy("run_start")
    minutes = minute_boundaries(
        F.max("run_end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.col("run_start")
    )
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begun = runs.withColumn("_begun", F.when(minutes <= gap_minutes, 0).otherwise(F.col("_visits")))
    numbered = begun.withColumn("visit_id", F.sum("_begun").over(running)).drop("_visits", "_begun")
    return numbered if earlier is None else numbered.where(F.col("ping_count").isNotNull())


def whole_visits(numbered_runs: DataFrame) -> DataFrame:
    """Visits from their runs."""
    return numbered_runs.groupBy("icao24", "callsign", "origin_country", "source_zone", "visit_id").agg(
        F.min("run_start").alias("visit_start"),
        F.max("run_end").alias("visit_end"),
        F.sum("ping_count").cast("long").alias("ping_count"),
    ).select(
        "icao24",
        "callsign",
        "origin_country",
        "source_zone",
        "visit_id",
        "visit_start",
        "visit_end",
        minute_boundaries("visit_start", "visit_end").alias("duration_minutes"),
        "ping_count",
    )


def build_visits(pings: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Visits per (icao24, callsign, origin_country, source_zone, visit_id).

    NULLs group as values and strings compare exactly. Start and end are the
    first and last ping times, duration counts minute boundaries between them,
    and ping_count includes repeated pings. Nothing filters on altitude or
    ground state, so overflights count as visits.
    """
    return whole_visits(number_runs(day_runs(pings, gap_minutes), gap_minutes))


def build_sessions(pings: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per (icao24, source_zone, visit_id) before the callsign split.

    ``visit_rows`` is how many visit rows the session yields (its distinct
    callsign/country pairs), ``callsign_count`` its distinct non-null callsigns.
    """
    visits = build_visits(pings, gap_minutes)
    return visits.groupBy("icao24", "source_zone", "visit_id").agg(
        F.min("visit_start").alias("session_start"),
        F.max("visit_end").alias("session_end"),
        F.sum("ping_count").cast("long").alias("ping_count"),
        F.count_distinct("callsign").alias("callsign_count"),
        F.count(F.lit(1)).alias("visit_rows"),
    ).select(
        "icao24",
        "source_zone",
        "visit_id",
        "session_start",
        "session_end",
        minute_boundaries("session_start", "session_end").alias("duration_minutes"),
        "ping_count",
        "callsign_count",
        "visit_rows",
    )
