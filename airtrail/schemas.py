"""Declared schemas of the input tables and of the relations the jobs build."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Fetched responses, one per zone and poll, as the pollers store them.
POSITION_POLLS = _schema(
    ("loaded_at", TimestampNTZType()),
    ("source_zone", StringType()),
    ("raw_payload", StringType()),
)
WEATHER_POLLS = _schema(
    ("loaded_at", TimestampNTZType()),
    ("source_zone", StringType()),
    ("raw_payload", StringType()),
    ("request_lat", DoubleType()),
    ("request_lon", DoubleType()),
)
ZONE_BOXES = _schema(
    ("source_zone", StringType()),
    ("lat_min", DoubleType()),
    ("lat_max", DoubleType()),
    ("lon_min", DoubleType()),
    ("lon_max", DoubleType()),
    ("site_lat", DoubleType()),
    ("site_lon", DoubleType()),
)
AIRLINE_CODES = _schema(
    ("callsign_prefix", StringType()),
    ("airline_name", StringType()),
    ("is_cargo", BooleanType()),
)

# Landed snapshots: the payload parsed once into a variant.
RAW_SNAPSHOTS = _schema(
    ("loaded_at", TimestampNTZType()),
    ("source_zone", StringType()),
    ("raw_payload", VariantType()),
)

PINGS = _schema(
    ("loaded_at", TimestampNTZType()),
    ("source_zone", StringType()),
    ("icao24", StringType()),
    ("callsign", StringType()),
    ("origin_country", StringType()),
    ("longitude", DoubleType()),
    ("latitude", DoubleType()),
    ("baro_altitude", DoubleType()),
    ("on_ground", BooleanType()),
    ("velocity", DoubleType()),
)
READINGS = _schema(
    ("loaded_at", TimestampNTZType()),
    ("source_zone", StringType()),
    ("temperature_c", DoubleType()),
    ("wind_speed_kmh", DoubleType()),
    ("precipitation_mm", DoubleType()),
    ("cloud_cover_pct", DoubleType()),
    ("visibility_m", DoubleType()),
)

VISIT_KEY = ["icao24", "callsign", "origin_country", "source_zone", "visit_id"]
VISIT_COLUMNS = VISIT_KEY + [
    "visit_start",
    "visit_end",
    "duration_minutes",
    "ping_count",
]
VISITS = _schema(
    ("icao24", StringType()),
    ("callsign", StringType()),
    ("origin_country", StringType()),
    ("source_zone", StringType()),
    ("visit_id", LongType()),
    ("visit_start", TimestampNTZType()),
    ("visit_end", TimestampNTZType()),
    ("duration_minutes", LongType()),
    ("ping_count", LongType()),
)
#: Pings combined to runs within a load day, as stored by day and bucket.
PING_RUNS = _schema(
    ("icao24", StringType()),
    ("callsign", StringType()),
    ("origin_country", StringType()),
    ("source_zone", StringType()),
    ("run_start", TimestampNTZType()),
    ("run_end", TimestampNTZType()),
    ("ping_count", LongType()),
    ("load_day", DateType()),
    ("bucket", IntegerType()),
)
#: The same with visit numbers.
VISIT_DAYS = StructType(PING_RUNS.fields + [StructField("visit_id", LongType(), True)])
MEASUREMENTS = [
    "temperature_c",
    "wind_speed_kmh",
    "precipitation_mm",
    "cloud_cover_pct",
    "visibility_m",
]
VISITS_WEATHER_COLUMNS = VISIT_COLUMNS + ["weather_loaded_at"] + MEASUREMENTS
VISIT_FACT_COLUMNS = VISITS_WEATHER_COLUMNS + ["callsign_prefix", "airline_name", "is_cargo"]
HOURLY_TRAFFIC_COLUMNS = [
    "source_zone",
    "visit_hour",
    "visit_count",
    "cargo_visit_count",
    "cargo_share_pct",
    "avg_duration_minutes",
    "avg_temperature_c",
    "avg_wind_speed_kmh",
]
VISITS_WEATHER = StructType(
    VISITS.fields
    + [StructField("weather_loaded_at", TimestampNTZType(), True)]
    + [StructField(m, DoubleType(), True) for m in MEASUREMENTS]
)
VISIT_FACTS = StructType(
    VISITS_WEATHER.fields
    + [
        StructField("callsign_prefix", StringType(), True),
        StructField("airline_name", StringType(), True),
        StructField("is_cargo", BooleanType(), True),
    ]
)
HOURLY_TRAFFIC = _schema(
    ("source_zone", StringType()),
    ("visit_hour", TimestampNTZType()),
    ("visit_count", LongType()),
    ("cargo_visit_count", LongType()),
    ("cargo_share_pct", DoubleType()),
    ("avg_duration_minutes", DoubleType()),
    ("avg_temperature_c", DoubleType()),
    ("avg_wind_speed_kmh", DoubleType()),
)
