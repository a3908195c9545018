"""Staging: typed pings and readings from raw JSON snapshots.

Each position snapshot holds a ``states`` array whose elements are arrays read
by zero-based slot. Each weather snapshot holds a ``current`` object with five
measurements. Payloads are parsed into Spark's variant type, and each value's JSON
type is checked before its cast, which alone would turn the number 123 into text:
a value of the wrong JSON type fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrail.sources.zones import tag_by_site

# Slots of a position state that staging reads: (slot, column, Spark type).
PING_SLOTS = [
    (0, "icao24", "string"),
    (1, "callsign", "string"),
    (2, "origin_country", "string"),
    (5, "longitude", "double"),
    (6, "latitude", "double"),
    (7, "baro_altitude", "double"),
    (8, "on_ground", "boolean"),
    (9, "velocity", "double"),
]

# Keys under the weather payload's "current" object: (JSON key, column).
READING_KEYS = [
    ("temperature_2m", "temperature_c"),
    ("wind_speed_10m", "wind_speed_kmh"),
    ("precipitation", "precipitation_mm"),
    ("cloud_cover", "cloud_cover_pct"),
    ("visibility", "visibility_m"),
]

# Variant names of the JSON types that a column of each Spark type takes; decimals also have a size.
JSON_TYPES = {"string": ["STRING"], "boolean": ["BOOLEAN"], "double": ["DOUBLE", "BIGINT"]}


def has_json_type(value: Column, dtype: str) -> Column:
    """Whether a variant holds a JSON value that a column of this Spark type takes."""
    kind = F.schema_of_variant(value)
    fits = kind.isin(JSON_TYPES[dtype])
    return kind.startswith("DECIMAL") | fits if dtype == "double" else fits


def typed(value: Column, name: str, dtype: str) -> Column:
    """A variant as a Spark type; NULL and JSON null give NULL, and another JSON type fails the job."""
    fits = has_json_type(value, dtype)
    result = F.variant_get(value, "$", dtype)
    wrong = F.raise_error(F.lit(f"{name} takes a JSON {dtype} or null"))
    return F.when(result.isNull() | fits, result).otherwise(wrong).alias(name)


def payload_variant(raw_payload: Column) -> Column:
    """The payload as a variant, parsing JSON text when it is still text."""
    return F.parse_json(raw_payload)


def states_array(payload: Column) -> Column:
    """The ``states`` array; NULL when it is null or missing."""
    return F.variant_get(payload, "$.states", "array<variant>")


def state_count(payload: Column) -> Column:
    """Number of states elements, 0 when states is null, missing or empty."""
    return F.coalesce(F.size(states_array(payload)), F.lit(0)).cast("long")


def _state(state: Column) -> Column:
    """A states element; JSON null in place of an array fails the job, as any other value does."""
    return F.coalesce(state, F.raise_error(F.lit("a state takes a JSON array")))


def _with_payload(raw: DataFrame) -> DataFrame:
    payload_type = raw.schema["raw_payload"].dataType.typeName()
    if payload_type == "variant":
        return raw
    return raw.withColumn("raw_payload", payload_variant(F.col("raw_payload")))


def explode_states(raw: DataFrame) -> DataFrame:
    """One row per states element, with its zero-based index and slot count.

    A null, missing or empty states array gives no rows; an element that is
    not an array fails the job.
    """
    parsed = _with_payload(raw)
    exploded = parsed.select(
        "loaded_at",
        "source_zone",
        F.posexplode(states_array(F.col("raw_payload"))).alias("state_index", "state"),
    )
    return exploded.select(
        "loaded_at",
        "source_zone",
        F.col("state_index").cast("int").alias("state_index"),
        F.size(_state(F.variant_get("state", "$", "array<variant>"))).cast("int").alias("slot_count"),
    )


def state_columns(state: Column) -> list[Column]:
    """The eight typed ping columns of one states element, an array of variants."""
    return [typed(F.get(state, F.lit(slot)), name, dtype) for slot, name, dtype in PING_SLOTS]


def stage_pings(raw: DataFrame) -> DataFrame:
    """Type every states element as a ping with its snapshot's time and zone.

    Strings are kept exactly as sent (no trimming or case folding); JSON
    integers become doubles; a missing slot or JSON null gives NULL. Repeated
    snapshots give repeated pings: nothing is filtered or deduplicated.
    """
    parsed = _with_payload(raw)
    states = F.variant_get("raw_payload", "$.states", "array<array<variant>>")
    exploded = parsed.select("loaded_at", "source_zone", F.explode(states).alias("state"))
    return exploded.select("loaded_at", "source_zone", *state_columns(_state(F.col("state"))))


def reading_columns(payload: Column) -> list[Column]:
    """The five typed measurements under the payload's ``current`` object."""
    current = F.variant_get(payload, "$.current", "map<string, variant>")
    return [typed(current[key], name, "double") for key, name in READING_KEYS]


def stage_readings(raw_weather: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """One reading per weather snapshot: load time, zone and five measurements.

    When ``zones`` is given, a snapshot without a zone takes the zone whose
    weather site was requested (see ``tag_by_site``). A missing key, JSON null
    or missing ``current`` object gives NULL; no unit conversion is applied.
    """
    if zones is not None and "request_lat" in raw_weather.columns:
        raw_weather = tag_by_site(raw_weather, zones)
    parsed = _with_payload(raw_weather)
    return parsed.select("loaded_at", "source_zone", *reading_columns(F.col("raw_payload")))
