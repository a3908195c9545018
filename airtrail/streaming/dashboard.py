"""The relations that the reporting dashboard reads, kept current while both feeds arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.operators import marts, reports
from airtrail.operators.privacy import MASK_TEXT, mask_identifiers
from airtrail.session import new_work_dir, use_utc
from airtrail.sources.catalog import publish_table
from airtrail.streaming.refresh import BUCKETS, FactStore, maintain_facts

RELATIONS = ("visit_facts", "hourly_traffic", "zone_cargo_share", "recent_visits")


def publish_dashboard(store: FactStore, role: str = "REPORTER") -> None:
    """Publish the four relations in the catalog's ``dashboard`` layer, as ``role`` reads them.

    Each switches to its new state only when that is written in full.
    """
    facts, hourly = store.facts(), store.hourly_traffic()
    states = (mask_identifiers(facts, role), hourly, marts.zone_cargo_share(hourly), reports.recent_visits(facts, role))
    for name, state in zip(RELATIONS, states):
        publish_table(state, "dashboard", name)


def published_counts(spark: SparkSession) -> DataFrame:
    """For each relation of the dashboard its rows, the visits they cover, and the rows with a masked aircraft."""
    counts = []
    for name in RELATIONS:
        relation = spark.table(f"dashboard.{name}")
        rows = F.count("*")
        visits = F.coalesce(F.sum("visit_count"), F.lit(0)) if "visit_count" in relation.columns else rows
        masked = F.count_if(F.col("icao24") == MASK_TEXT) if "icao24" in relation.columns else F.lit(0)
        counts.append(relation.agg(F.lit(name).alias("relation"), rows.alias("row_count"), visits.alias("visit_count"), masked.cast("long").alias("masked_rows")))
    return reduce(DataFrame.union, counts)


def refresh_dashboard(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    buckets: int = BUCKETS,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Bring the dashboard's relations up to date with all arrived rows, and report what is published.

    Run it with ``every``, such as '5 minutes', to follow both feeds until their queries are stopped. A run
    that takes up the same ``work_dir`` resumes where the last one stopped: a micro-batch that wasn't
    finished is written again in its own place, so no row is lost or counted twice.
    """
    use_utc(spark)
    work = work_dir or new_work_dir(spark, "refresh-dashboard")
    maintain_facts(spark, tables_dir, work, buckets, max_files_per_trigger, keep_hourly=True, publish=publish_dashboard, every=every)
    return published_counts(spark)
