"""Airline lookup: loading with a uniqueness check, and the prefix join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrail.functions.text import callsign_prefix
from airtrail.schemas import VISITS_WEATHER_COLUMNS

UNKNOWN_AIRLINE = "Unknown"


class DuplicatePrefixError(ValueError):
    """The airline lookup repeats a callsign prefix, which would multiply facts."""


def validate_airlines(airlines: DataFrame) -> int:
    """Fail when a callsign_prefix occurs more than once; return the row count.

    Prefixes compare exactly (no trimming or case folding); a repeated NULL
    prefix counts as a repeat too.
    """
    stats = (
        airlines.groupBy("callsign_prefix")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.sum("n").alias("rows"), F.max("n").alias("most"), F.max_by("callsign_prefix", "n").alias("worst"))
        .first()
    )
    rows = int(stats["rows"] or 0)
    if rows and stats["most"] > 1:
        raise DuplicatePrefixError(
            f"callsign_prefix {stats['worst']!r} occurs {stats['most']} times in the airline lookup"
        )
    return rows


def load_airlines(airline_codes: DataFrame) -> DataFrame:
    """The checked airline lookup, values unchanged."""
    validate_airlines(airline_codes)
    return airline_codes.select("callsign_prefix", "airline_name", "is_cargo")


def attach_airline(visits_weather: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add callsign_prefix, airline_name and is_cargo to each visit.

    The prefix is the first three characters of the space-trimmed callsign and
    must equal the lookup's prefix exactly. A visit without a match is
    'Unknown' and not cargo, and keeps its prefix. ``airlines`` must hold each
    prefix at most once (``load_airlines`` checks), so no row is multiplied.
    """
    with_prefix = visits_weather.withColumn("callsign_prefix", callsign_prefix("callsign"))
    lookup = airlines.select(
        F.col("callsign_prefix").alias("_prefix"),
        F.col("airline_name").alias("_airline_name"),
        F.col("is_cargo").alias("_is_cargo"),
    )
    joined = with_prefix.join(lookup, with_prefix["callsign_prefix"] == lookup["_prefix"], "left")
    return joined.select(
        *VISITS_WEATHER_COLUMNS,
        "callsign_prefix",
        F.coalesce(F.col("_airline_name"), F.lit(UNKNOWN_AIRLINE)).alias("airline_name"),
        F.coalesce(F.col("_is_cargo"), F.lit(False)).alias("is_cargo"),
    )
