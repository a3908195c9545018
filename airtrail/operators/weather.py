"""Nearest-in-time weather for each visit, and the top-one rule.

``attach_nearest_weather`` is a two-sided as-of join: each visit takes the
reading of its zone closest to ``visit_start`` in whole seconds, before or
after, at any distance. The earlier reading wins a tie; within one second the
earliest load time, then the lower measurements (NULLs last) win.

Plan shape, built to hold when one zone carries a third of all visits:

1. Readings shrink to one per (zone, second) by an aggregate that combines
   map-side. The chosen reading is packed into one struct, so a NULL
   measurement is never filled from a neighbour.
2. Visits and readings are unioned and partitioned by (zone, time bucket), so
   a busy zone is split across many tasks. Inside a bucket the last reading at
   or before each visit is carried forward in time order, and the first at or
   after it is carried backward, with readings sorting before visits in the
   same second. Both are running frames, linear in the bucket size.
3. A visit whose bucket has no reading on one side takes it from the nearest
   occupied bucket. That comes from a small table with one row per occupied
   (zone, bucket), carried across buckets per zone; its size is bounded by
   zones x buckets, not by visits, and Spark chooses how to join it.
4. Each visit keeps the closer of its two candidates, the earlier on a tie.

``keep_closest_visit`` then applies the published facts' top-one rule per
(icao24, visit_id) as a ``min`` over a sort-key struct, an aggregate that also
combines map-side, so a large group never has to be sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtrail.functions.ordering import nulls_last_fields
from airtrail.functions.timeutil import MICROS_PER_HOUR, MICROS_PER_SECOND, floor_div, whole_units
from airtrail.operators.staging import stage_pings
from airtrail.schemas import MEASUREMENTS, VISIT_COLUMNS, VISITS_WEATHER_COLUMNS

BUCKET_SECONDS = MICROS_PER_HOUR // MICROS_PER_SECOND
_READING = "_reading"


def readings_per_second(readings: DataFrame) -> DataFrame:
    """The preferred reading of each (source_zone, second) as a struct ``_reading``.

    Struct fields: the sort key (load time, then each measurement NULLs last),
    which also carries every value of the chosen reading.
    """
    keyed = readings.where(F.col("source_zone").isNotNull() & F.col("loaded_at").isNotNull())
    key = F.struct(
        F.col("loaded_at").alias("weather_loaded_at"),
        *nulls_last_fields(*[(m, F.col(m)) for m in MEASUREMENTS]),
    )
    return keyed.groupBy(
        "source_zone", whole_units("loaded_at", MICROS_PER_SECOND).alias("_sec")
    ).agg(F.min(key).alias(_READING))


def _bucket(sec: Column, bucket_seconds: int) -> Column:
    return floor_div(sec, bucket_seconds)


def _candidate(sec: Column) -> Column:
    return F.struct(sec.alias("sec"), F.col(_READING).alias("reading"))


def _bucket_carry(per_second: DataFrame, visit_buckets: DataFrame) -> DataFrame:
    """For each (zone, bucket) holding visits: nearest readings in other buckets.

    ``_carry_before`` is the last reading of the closest earlier occupied bucket,
    ``_carry_after`` the first reading of the closest later one.
    """
    occupied = per_second.groupBy("source_zone", "_bucket").agg(
        F.max(_candidate(F.col("_sec"))).alias("_last_in"),
        F.min(_candidate(F.col("_sec"))).alias("_first_in"),
    )
    marks = visit_buckets.select("source_zone", "_bucket", F.lit(0).alias("_kind"))
    both = marks.unionByName(
        occupied.select("source_zone", "_bucket", F.lit(1).alias("_kind"), "_last_in", "_first_in"),
        allowMissingColumns=True,
    )
    # Within one bucket the visit marker sorts before the bucket's own readings,
    # so the strictly-preceding frame sees only other buckets.
    upward = Window.partitionBy("source_zone").orderBy("_bucket", "_kind").rowsBetween(
        Window.unboundedPreceding, -1
    )
    downward = Window.partitionBy("source_zone").orderBy(F.col("_bucket").desc(), "_kind").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = both.select(
        "source_zone",
        "_bucket",
        "_kind",
        F.last("_last_in", ignorenulls=True).over(upward).alias("_carry_before"),
        F.last("_first_in", ignorenulls=True).over(downward).alias("_carry_after"),
    )
    return carried.where(F.col("_kind") == 0).drop("_kind")


def attach_nearest_weather(
    visits: DataFrame,
    readings: DataFrame,
    bucket_seconds: int = BUCKET_SECONDS,
    visit_times: DataFrame | None = None,
) -> DataFrame:
    """Every visit with its zone's nearest reading (see module docstring).

    Output: the nine visit columns, ``weather_loaded_at`` and the five
    measurements; NULL weather for a visit whose zone has no reading. One row
    per input visit.

    ``visit_times`` optionally supplies (source_zone, loaded_at) rows whose
    buckets cover every visit start, such as the raw snapshots every ping
    comes from. The carry table is then built from that cheap scan instead of
    evaluating ``visits`` a second time.
    """
    per_second = readings_per_second(readings).withColumn(
        "_bucket", _bucket(F.col("_sec"), bucket_seconds)
    )
    keyed_visits = visits.select(
        *VISIT_COLUMNS,
        whole_units("visit_start", MICROS_PER_SECOND).alias("_sec"),
    ).withColumn("_bucket", _bucket(F.col("_sec"), bucket_seconds))

    events = keyed_visits.withColumn("_kind", F.lit(1)).unionByName(
        per_second.withColumn("_kind", F.lit(0)), allowMissingColumns=True
    )
    zone_bucket = Window.partitionBy("source_zone", "_bucket")
    forward = zone_bucket.orderBy("_sec", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backward = zone_bucket.orderBy(F.col("_sec").desc(), "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reading_point = F.when(F.col("_kind") == 0, _candidate(F.col("_sec")))
    filled = events.select(
        "*",
        F.last(reading_point, ignorenulls=True).over(forward).alias("_before"),
        F.last(reading_point, ignorenulls=True).over(backward).alias("_after"),
    ).where(F.col("_kind") == 1)

    if visit_times is None:
        covering = keyed_visits.select("source_zone", "_sec")
    else:
        covering = visit_times.select(
            "source_zone", whole_units("loaded_at", MICROS_PER_SECOND).alias("_sec")
        )
    visit_buckets = covering.where(F.col("source_zone").isNotNull()).select(
        "source_zone", _bucket(F.col("_sec"), bucket_seconds).alias("_bucket")
    ).distinct()
    carry = _bucket_carry(per_second, visit_buckets)
    joined = filled.join(carry, ["source_zone", "_bucket"], "left")

    before = F.coalesce(F.col("_before"), F.col("_carry_before"))
    after = F.coalesce(F.col("_after"), F.col("_carry_after"))
    chosen = (
        F.when(before.isNull(), after)
        .when(after.isNull(), before)
        .when(F.col("_sec") - before["sec"] <= after["sec"] - F.col("_sec"), before)
        .otherwise(after)
    )
    picked = joined.select(*VISIT_COLUMNS, chosen["reading"].alias("_r"))
    return picked.select(
        *VISIT_COLUMNS,
        F.col("_r.weather_loaded_at").alias("weather_loaded_at"),
        *[F.col(f"_r.{m}").alias(m) for m in MEASUREMENTS],
    )


def reading_reach(new_readings: DataFrame, old_readings: DataFrame) -> DataFrame:
    """Spans of visit starts whose nearest reading the new readings can change.

    One row per distinct new (source_zone, second): ``_lo`` and ``_hi`` are the
    seconds of the closest old readings of that zone strictly before and after
    it (NULL when there is none, meaning unbounded). A visit outside every span
    keeps its nearest reading: any new reading is farther from it than the old
    neighbour on its side. Old readings are ordered per zone, one row per
    second; a zone has one reading per poll, so this grows with time, not with
    the position feed.
    """

    def seconds(readings: DataFrame, kind: int) -> DataFrame:
        return (
            readings.where(F.col("source_zone").isNotNull() & F.col("loaded_at").isNotNull())
            .select("source_zone", whole_units("loaded_at", MICROS_PER_SECOND).alias("_sec"))
            .distinct()
            .withColumn("_kind", F.lit(kind))
        )

    both = seconds(old_readings, 0).unionByName(seconds(new_readings, 1))
    old_sec = F.when(F.col("_kind") == 0, F.col("_sec"))
    # New rows sort before old rows of the same second, so the strictly
    # preceding frame holds only old seconds strictly before (or after) it.
    up = Window.partitionBy("source_zone").orderBy("_sec", F.col("_kind").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    down = Window.partitionBy("source_zone").orderBy(F.col("_sec").desc(), F.col("_kind").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    spans = both.select(
        "source_zone",
        "_kind",
        F.last(old_sec, ignorenulls=True).over(up).alias("_lo"),
        F.last(old_sec, ignorenulls=True).over(down).alias("_hi"),
    )
    return spans.where(F.col("_kind") == 1).select("source_zone", "_lo", "_hi")


def visits_in_reach(visits: DataFrame, reach: DataFrame) -> DataFrame:
    """Visits whose start lies in a span of ``reach`` for their zone, once each."""
    start = whole_units("visit_start", MICROS_PER_SECOND)
    inside = (
        (visits["source_zone"] == reach["source_zone"])
        & (reach["_lo"].isNull() | (start >= reach["_lo"]))
        & (reach["_hi"].isNull() | (start <= reach["_hi"]))
    )
    return visits.join(reach, inside, "left_semi")


def weather_distance_seconds(visits_weather: DataFrame) -> Column:
    """Absolute second boundaries between visit_start and weather_loaded_at."""
    return F.abs(
        whole_units("weather_loaded_at", MICROS_PER_SECOND) - whole_units("visit_start", MICROS_PER_SECOND)
    )


def _closest_key(visits_weather: DataFrame) -> Column:
    """Top-one order: distance, reading time, zone, start, callsign, country (NULLs last)."""
    ordered = nulls_last_fields(
        ("distance", weather_distance_seconds(visits_weather)),
        ("weather_loaded_at", F.col("weather_loaded_at")),
        ("source_zone", F.col("source_zone")),
        ("visit_start", F.col("visit_start")),
        ("callsign", F.col("callsign")),
        ("origin_country", F.col("origin_country")),
    )
    rest = [
        F.col(c).alias(f"_v_{c}")
        for c in VISITS_WEATHER_COLUMNS
        if c not in ("icao24", "visit_id")
    ]
    return F.struct(*ordered, *rest)


def keep_closest_visit(visits_weather: DataFrame) -> DataFrame:
    """Keep one row per (icao24, visit_id), NULLs equal: the one nearest its reading.

    visit_id restarts per zone, so an aircraft's visits with the same number in
    different zones (and with different callsigns) compete, and only one
    survives. A visit without weather loses to any visit with weather.
    """
    best = visits_weather.groupBy("icao24", "visit_id").agg(F.min(_closest_key(visits_weather)).alias("_best"))
    return best.select(
        *[
            F.col(c) if c in ("icao24", "visit_id") else F.col(f"_best._v_{c}").alias(c)
            for c in VISITS_WEATHER_COLUMNS
        ]
    )


def visits_dropped_by_closest_rule(visits_weather: DataFrame) -> DataFrame:
    """Rows the top-one rule removes; with the kept rows they make up the input."""
    kept = keep_closest_visit(visits_weather).select(
        *[F.col(c).alias(f"_k_{c}") for c in ("icao24", "visit_id", "callsign", "origin_country", "source_zone")]
    )
    joined = visits_weather.join(
        kept,
        visits_weather["icao24"].eqNullSafe(kept["_k_icao24"])
        & visits_weather["visit_id"].eqNullSafe(kept["_k_visit_id"]),
        "inner",
    )
    same_row = (
        F.col("callsign").eqNullSafe(F.col("_k_callsign"))
        & F.col("origin_country").eqNullSafe(F.col("_k_origin_country"))
        & F.col("source_zone").eqNullSafe(F.col("_k_source_zone"))
    )
    return joined.where(~same_row).select(*VISIT_COLUMNS, "weather_loaded_at")


def aircraft_per_poll(position_polls: DataFrame) -> DataFrame:
    """Distinct aircraft of each (source_zone, loaded_at) that was polled, 0 where none was seen."""
    poll = ["source_zone", "loaded_at"]
    seen = stage_pings(position_polls).select(*poll, "icao24")
    polled = position_polls.select(*poll, F.lit(None).cast("string").alias("icao24"))
    return seen.union(polled).distinct().groupBy(*poll).agg(F.count("icao24").alias("aircraft"))


def weather_effect_on_traffic(position_polls: DataFrame, readings: DataFrame) -> DataFrame:
    """Per zone and measurement: how many more aircraft a unit more of it goes with, and how closely.

    Each poll takes the zone's reading nearest in time. Values are compared within the same hour of day, so
    the daily rhythm of traffic and weather is left out. Only sums per zone, measurement and hour are kept,
    and these combine before the shuffle. A measurement that never varies within an hour has no effect to
    measure, which gives null.
    """
    polls = aircraft_per_poll(position_polls)
    absent = [F.lit(None).cast("string").alias(c) for c in ("icao24", "callsign", "origin_country")]
    as_visits = polls.select(
        *absent, "source_zone", F.lit(0).cast("long").alias("visit_id"), F.col("loaded_at").alias("visit_start"),
        F.col("loaded_at").alias("visit_end"), F.lit(0).cast("long").alias("duration_minutes"), F.col("aircraft").alias("ping_count"),
    )
    times = position_polls.select("source_zone", "loaded_at")
    under = attach_nearest_weather(as_visits, readings, visit_times=times).select(
        "source_zone", F.hour("visit_start").alias("hour"), F.col("ping_count").cast("double").alias("aircraft"), *MEASUREMENTS
    )
    values = under.unpivot(["source_zone", "hour", "aircraft"], MEASUREMENTS, "measurement", "value")
    aircraft = F.when(F.col("value").isNotNull(), F.col("aircraft"))
    n = F.count("value")
    per_hour = values.groupBy("source_zone", "measurement", "hour").agg(
        n.alias("n"),
        (n * F.covar_pop("aircraft", "value")).alias("shared"),
        F.when(F.min("value") < F.max("value"), n * F.var_pop("value")).alias("of_value"),
        F.when(F.min(aircraft) < F.max(aircraft), n * F.var_pop(aircraft)).alias("of_aircraft"),
    )
    # Hours without variation add nothing; if no hour has any, the sum is null and so is the result.
    shared = F.sum(F.when(F.col("of_value").isNotNull() & F.col("of_aircraft").isNotNull(), F.col("shared")).otherwise(0.0))
    return per_hour.groupBy("source_zone", "measurement").agg(
        F.sum("n").alias("poll_count"),
        (shared / F.sum("of_value")).alias("aircraft_per_unit"),
        (shared / F.sqrt(F.sum("of_value")) / F.sqrt(F.sum("of_aircraft"))).alias("correlation"),
    )
