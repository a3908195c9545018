"""The shared upstream of every job: staged pings and readings, visits and facts.

Each function takes the session and the folder holding the input tables and
returns a lazy DataFrame; nothing runs until a job's result is consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtrail.operators.airlines import attach_airline, load_airlines
from airtrail.operators.sessions import build_visits
from airtrail.operators.staging import stage_pings, stage_readings
from airtrail.operators.weather import attach_nearest_weather, keep_closest_visit
from airtrail.session import use_utc
from airtrail.sources import tables


def position_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_position_polls(spark, tables_dir)


def pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_pings(position_polls(spark, tables_dir))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return stage_readings(tables.read_weather_polls(spark, tables_dir), tables.read_zone_boxes(spark, tables_dir))


def visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_visits(pings(spark, tables_dir))


def visits_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Visit starts are snapshot load times, so the raw table's (zone, time)
    # pairs cover every visit's bucket without parsing any payload.
    return attach_nearest_weather(
        visits(spark, tables_dir),
        readings(spark, tables_dir),
        visit_times=position_polls(spark, tables_dir).select("source_zone", "loaded_at"),
    )


def airlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_airlines(tables.read_airline_codes(spark, tables_dir))


def visit_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of the visits kept by the top-one rule (the published fact table)."""
    return attach_airline(keep_closest_visit(visits_weather(spark, tables_dir)), airlines(spark, tables_dir))


def visit_facts_all_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of every visit, without the top-one rule."""
    return attach_airline(visits_weather(spark, tables_dir), airlines(spark, tables_dir))
