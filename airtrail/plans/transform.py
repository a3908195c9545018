"""One full run of the transform, publishing every layer as catalog tables.

Staged pings and readings, the lookup, visits, the kept visits with weather,
the visit facts and the hourly mart are each written once and read back by
the next step, so the costly upstream (JSON parsing, sessionization, the
nearest-weather join) runs once per run rather than once per consumer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.operators import airlines as airline_ops
from airtrail.operators import marts, sessions, staging, weather
from airtrail.session import use_utc
from airtrail.sources import tables
from airtrail.sources.catalog import publish_table


def transform_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the seven relations and report their row counts."""
    use_utc(spark)
    published: list[tuple[str, str]] = []

    def publish(df: DataFrame, layer: str, name: str) -> DataFrame:
        qualified = publish_table(df, layer, name)
        published.append((layer, name))
        return spark.table(qualified)

    raw_positions = tables.read_position_polls(spark, tables_dir)
    zones = tables.read_zone_boxes(spark, tables_dir)
    pings = publish(staging.stage_pings(raw_positions), "staging", "pings")
    readings = publish(
        staging.stage_readings(tables.read_weather_polls(spark, tables_dir), zones), "staging", "readings"
    )
    lookup = publish(
        airline_ops.load_airlines(tables.read_airline_codes(spark, tables_dir)), "staging", "airlines"
    )
    visits = publish(sessions.build_visits(pings), "intermediate", "visits")
    kept = publish(
        weather.keep_closest_visit(weather.attach_nearest_weather(visits, readings)),
        "intermediate",
        "visits_weather",
    )
    facts = publish(airline_ops.attach_airline(kept, lookup), "marts", "visit_facts")
    publish(marts.hourly_traffic(facts), "marts", "hourly_traffic")

    counts = [
        spark.table(f"{layer}.{name}").agg(
            F.lit(layer).alias("layer"), F.lit(name).alias("relation"), F.count(F.lit(1)).alias("row_count")
        )
        for layer, name in published
    ]
    return reduce(DataFrame.unionByName, counts)

