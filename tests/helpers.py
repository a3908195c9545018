"""Small builders for hand-made test rows."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import DataFrame, SparkSession

from airtrail import schemas


def at(text: str) -> dt.datetime:
    """A wall-clock time 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return dt.datetime.fromisoformat(text)


def pings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Pings from (icao24, callsign, source_zone, loaded_at) tuples; other columns fixed."""
    full = [
        (at(t), zone, icao, callsign, "Testland", 0.0, 0.0, 100.0, False, 50.0)
        for icao, callsign, zone, t in rows
    ]
    return spark.createDataFrame(full, schemas.PINGS)


def readings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Readings from (source_zone, loaded_at, temperature, wind) tuples."""
    full = [(at(t), zone, temp, wind, 0.0, 50.0, 10000.0) for zone, t, temp, wind in rows]
    return spark.createDataFrame(full, schemas.READINGS)


def position_payload(states) -> str:
    return json.dumps({"time": 0, "states": states})


def position_polls_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Raw position rows from (loaded_at, zone, payload text)."""
    return spark.createDataFrame([(at(t), z, p) for t, z, p in rows], schemas.POSITION_POLLS)


def normalize(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    return value


def rows_of(df: DataFrame, columns: list[str] | None = None) -> list[tuple]:
    selected = df.select(*columns) if columns else df
    return sorted(
        (tuple(normalize(v) for v in r) for r in selected.collect()),
        key=lambda r: tuple((v is None, str(v)) for v in r),
    )
