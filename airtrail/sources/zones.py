"""Zone lookups: weather-site tagging and point-in-box assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def site_index(zones: DataFrame) -> DataFrame:
    """One zone per weather site point; the smallest name wins a shared point."""
    return (
        zones.where(F.col("site_lat").isNotNull() & F.col("site_lon").isNotNull())
        .groupBy("site_lat", "site_lon")
        .agg(F.min("source_zone").alias("_site_zone"))
    )


def site_zone_for_requests(weather: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``tagged_zone``: the zone whose site equals the request point exactly.

    Matching is exact double equality on both coordinates. The payload's own
    grid-snapped coordinates are never used. NULL when no site matches or a
    coordinate is NULL. The zone table is at most one row per site, so the join
    never multiplies snapshots.
    """
    sites = site_index(zones)
    joined = weather.join(
        sites,
        (weather["request_lat"] == sites["site_lat"]) & (weather["request_lon"] == sites["site_lon"]),
        "left",
    )
    return joined.select(*[weather[c] for c in weather.columns], F.col("_site_zone").alias("tagged_zone"))


def tag_by_site(weather: DataFrame, zones: DataFrame) -> DataFrame:
    """Fill a NULL ``source_zone`` with the zone of the requested site."""
    tagged = site_zone_for_requests(weather, zones)
    return tagged.withColumn(
        "source_zone", F.coalesce(F.col("source_zone"), F.col("tagged_zone"))
    ).drop("tagged_zone")


def tag_weather_sites(weather: DataFrame, zones: DataFrame) -> DataFrame:
    """Each weather snapshot with its own zone and the zone its request point names."""
    tagged = site_zone_for_requests(weather, zones)
    return tagged.select(
        "loaded_at",
        "request_lat",
        "request_lon",
        F.col("source_zone").alias("given_zone"),
        "tagged_zone",
    )
