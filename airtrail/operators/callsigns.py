"""What callsigns tell over time: the airline of visits without one, and the flights that keep coming back."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtrail.functions.text import callsign_prefix
from airtrail.functions.timeutil import MICROS_PER_MINUTE, epoch_micros, whole_units
from airtrail.operators.airlines import UNKNOWN_AIRLINE
from airtrail.schemas import VISIT_KEY

DAY_MINUTES = 24 * 60


def nearest_named_visit(visits: DataFrame) -> DataFrame:
    """Visits without a callsign, with `donor`: the same aircraft's visit nearest in time that has one.

    Visits are never paired. Going back in time over the ends of named visits, the earliest start so far is
    that of a visit which overlaps this one, or else of the next one after it. Going forward, the last end
    so far is that of the visit before it. The same within the zone settles ties in favour of that zone.
    """
    began, ended = epoch_micros("visit_start"), epoch_micros("visit_end")
    named = F.coalesce(callsign_prefix("callsign") != "", F.lit(False))
    donor = F.struct("visit_start", F.col("source_zone").alias("zone"), "callsign", ended.alias("ended"))
    marked = visits.where("icao24 is not null").select(
        *VISIT_KEY, "visit_start", began.alias("began"), ended.alias("ended"), named.alias("named"),
        F.when(named, ended).otherwise(began).alias("at"),
        F.when(named, donor).alias("by_start"),
        F.when(named, F.struct((-ended).alias("latest"), donor.alias("visit"))).alias("by_end"),
    ).withColumn("back", -F.col("at"))

    def distance(other: Column) -> Column:
        return F.greatest(F.lit(0), epoch_micros(other["visit_start"]) - F.col("ended"), F.col("began") - other["ended"])

    found = []
    for keys in (["icao24"], ["icao24", "source_zone"]):
        same = Window.partitionBy(*keys)
        later = F.min("by_start").over(same.orderBy("back").rangeBetween(Window.unboundedPreceding, Window.currentRow))
        earlier = F.min("by_end").over(same.orderBy("at").rangeBetween(Window.unboundedPreceding, -1))
        names = [f"later_{len(keys)}", f"earlier_{len(keys)}"]
        marked = marked.withColumns(dict(zip(names, (later, earlier["visit"]))))
        found += [F.col(name) for name in names]
    ranked = [
        F.when(c.isNotNull(), F.struct(distance(c).alias("distance"), (~c["zone"].eqNullSafe(F.col("source_zone"))).alias("elsewhere"), c.alias("visit")))
        for c in found
    ]
    return marked.where("not named").select(*VISIT_KEY, "visit_start", F.least(*ranked)["visit"].alias("donor"))


def recover_airlines(visits: DataFrame, airlines: DataFrame) -> DataFrame:
    """The airline of visits without a callsign, taken from the same aircraft's nearest other visit.

    The time between two visits is 0 if they touch or overlap. Ties go to a visit in the same zone, then to
    the earliest start, then to the smallest zone and callsign. An aircraft that never shows a callsign
    stays 'Unknown' and not cargo. Visits without an aircraft address are left out. ``airlines`` must hold
    each prefix at most once.
    """
    lookup = airlines.select(F.col("callsign_prefix").alias("prefix"), "airline_name", "is_cargo")
    found = nearest_named_visit(visits).withColumn("donor_prefix", callsign_prefix(F.col("donor.callsign")))
    return found.join(lookup, F.col("donor_prefix") == F.col("prefix"), "left").select(
        *VISIT_KEY,
        "visit_start",
        F.col("donor.zone").alias("donor_zone"),
        F.col("donor.visit_start").alias("donor_start"),
        F.col("donor.callsign").alias("donor_callsign"),
        F.coalesce("airline_name", F.lit(UNKNOWN_AIRLINE)).alias("airline_name"),
        F.coalesce("is_cargo", F.lit(False)).alias("is_cargo"),
    )


def infer_timetable(visits: DataFrame) -> DataFrame:
    """Per zone and flight: days seen, usual minute of the day, and mean distance of the arrivals from it.

    A flight is a callsign without outer spaces and in upper case; its first visit on a date is its arrival.
    The usual minute is the arrival minute with the least total distance to all arrivals, the shorter way
    round the clock, and the smallest such minute on a tie. Arrivals are counted per minute first, so a
    flight holds at most one entry for each minute of the day however long the history is.
    """
    flight = F.translate(F.trim("callsign"), ascii_lowercase, ascii_uppercase)
    arrivals = visits.select("source_zone", flight.alias("flight"), "visit_start").where("flight <> ''").groupBy(
        "source_zone", "flight", F.to_date("visit_start")
    ).agg(F.min("visit_start").alias("arrival"))
    minute = F.pmod(whole_units("arrival", MICROS_PER_MINUTE), F.lit(DAY_MINUTES)).cast("int")
    per_minute = arrivals.groupBy("source_zone", "flight", minute.alias("minute")).agg(F.count("*").alias("days"))
    flights = per_minute.groupBy("source_zone", "flight").agg(
        F.sum("days").alias("day_count"), F.collect_list(F.struct("minute", "days")).alias("minutes")
    )

    def total_distance(usual: Column) -> Column:
        def add(total: Column, other: Column) -> Column:
            apart = F.abs(other["minute"] - usual["minute"])
            return total + other["days"] * F.least(apart, DAY_MINUTES - apart)

        return F.aggregate("minutes", F.lit(0).cast("long"), add)

    best = F.array_min(F.transform("minutes", lambda m: F.struct(total_distance(m).alias("total"), m["minute"].alias("minute"))))
    return flights.withColumn("best", best).select(
        "source_zone",
        "flight",
        "day_count",
        F.col("best.minute").alias("usual_minute"),
        (F.col("best.total") / F.col("day_count")).alias("avg_deviation_minutes"),
    )
