"""How aircraft move: landings and takeoffs within a zone, and transfers from one zone to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtrail.functions.text import callsign_prefix
from airtrail.functions.timeutil import epoch_micros, minute_boundaries
from airtrail.operators.sessions import AIRCRAFT_ZONE, GAP_MINUTES, build_visits


def airport_movements(pings: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Each change between airborne and on the ground that an aircraft's pings show within one visit.

    At any one time an aircraft is on the ground if one of its pings says so, else airborne if one says
    that; times that tell neither are skipped, but keep a visit going. `callsign` is the smallest
    one at `seen_after`. Pings without an aircraft address are left out. All windows share one
    partitioning by aircraft and zone, over one row for each time.
    """
    times = pings.where("icao24 is not null").groupBy(*AIRCRAFT_ZONE, "loaded_at").agg(
        F.max("on_ground").alias("grounded"), F.min("callsign").alias("callsign")
    )
    order = Window.partitionBy(*AIRCRAFT_ZONE).orderBy("loaded_at")
    gap = minute_boundaries(F.lag("loaded_at").over(order), F.col("loaded_at"))
    starts = times.withColumn("starts", F.when(gap <= gap_minutes, 0).otherwise(1))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = starts.withColumn("visit_id", F.sum("starts").over(running).cast("long")).where("grounded is not null")
    before = {name: F.lag(name).over(order) for name in ("loaded_at", "grounded", "visit_id")}
    seen = known.select("*", *(column.alias(f"{name}_before") for name, column in before.items()))
    changed = seen.where("visit_id = visit_id_before and grounded <> grounded_before")
    return changed.select(
        *AIRCRAFT_ZONE,
        "visit_id",
        F.when(F.col("grounded"), "landing").otherwise("takeoff").alias("movement"),
        F.col("loaded_at_before").alias("seen_before"),
        F.col("loaded_at").alias("seen_after"),
        "callsign",
    )


def cargo_sessions(visits: DataFrame, airline_codes: DataFrame) -> DataFrame:
    """Sessions (icao24, source_zone, session_start, session_end, is_cargo) of aircraft with an address.

    A session is cargo if any callsign in it has the prefix of a cargo airline. The lookup may repeat
    prefixes; each counts once.
    """
    cargo = airline_codes.where("is_cargo").select(F.col("callsign_prefix").alias("prefix"), F.lit(True).alias("cargo")).distinct()
    flown = visits.where("icao24 is not null").withColumn("prefix", callsign_prefix("callsign")).join(cargo, "prefix", "left")
    return flown.groupBy(*AIRCRAFT_ZONE, "visit_id").agg(
        F.min("visit_start").alias("session_start"),
        F.max("visit_end").alias("session_end"),
        F.coalesce(F.max("cargo"), F.lit(False)).alias("is_cargo"),
    )


def transfers(sessions: DataFrame) -> DataFrame:
    """Sessions that follow one in another zone, with `from_zone` and the minutes between.

    The origin is the session that ended last among those that started earlier, if all of them had
    ended; the smallest zone wins a tie. One running window finds it, so sessions are never paired.
    """
    earlier = Window.partitionBy("icao24").orderBy(epoch_micros("session_start")).rangeBetween(Window.unboundedPreceding, -1)
    ended = F.struct((-epoch_micros("session_end")).alias("latest"), F.col("source_zone").alias("zone"), F.col("session_end").alias("end"))
    found = sessions.withColumn("origin", F.min(ended).over(earlier))
    moved = found.where((F.col("origin.end") < F.col("session_start")) & (F.col("origin.zone") != F.col("source_zone")))
    return moved.select(
        "icao24",
        F.col("origin.zone").alias("from_zone"),
        F.col("source_zone").alias("to_zone"),
        "is_cargo",
        minute_boundaries(F.col("origin.end"), F.col("session_start")).alias("gap_minutes"),
    )


def zone_transfers(pings: DataFrame, airline_codes: DataFrame) -> DataFrame:
    """Transfers, those of cargo airlines, aircraft and minutes between, for each pair of zones.

    Transfers are first combined per aircraft, so a busy pair of zones isn't counted in one task.
    """
    moved = transfers(cargo_sessions(build_visits(pings), airline_codes))
    pair = ["from_zone", "to_zone"]
    per_aircraft = moved.groupBy(*pair, "icao24").agg(
        F.count("*").alias("n"), F.count_if("is_cargo").alias("cargo"), F.min("gap_minutes").alias("least"), F.sum("gap_minutes").alias("total")
    )
    return per_aircraft.groupBy(*pair).agg(
        F.sum("n").alias("transfer_count"),
        F.sum("cargo").alias("cargo_transfer_count"),
        F.count("*").alias("aircraft_count"),
        F.min("least").alias("min_gap_minutes"),
        (F.sum("total") / F.sum("n")).alias("avg_gap_minutes"),
    )
