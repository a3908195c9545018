"""Landing: fetched JSON responses -> raw snapshot tables.

A response is stored once as a variant, so later stages never re-read JSON
text. Malformed JSON fails the write job; Spark commits a file write only when
every task succeeds, so a failed load leaves the target unchanged. Loads only
ever append.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrail.sources.zones import tag_by_site


def parse_responses(responses: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Raw snapshot rows: load time, zone as given, payload parsed to a variant.

    A NULL ``loaded_at`` takes ``load_time``, or the session's local time. The time is passed as
    text, because a datetime value would be read in the time zone of the process.
    """
    fallback = F.lit(load_time.isoformat(" ")).cast("timestamp_ntz") if load_time is not None else F.localtimestamp()
    return responses.select(
        F.coalesce(F.col("loaded_at"), fallback).cast("timestamp_ntz").alias("loaded_at"),
        F.col("source_zone"),
        F.parse_json(F.col("raw_payload")).alias("raw_payload"),
    )


def tag_weather_responses(responses: DataFrame, zones: DataFrame) -> DataFrame:
    """Weather responses with an untagged zone filled from the requested site."""
    return tag_by_site(responses, zones)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to the Parquet table at ``path`` (created on first write)."""
    df.write.mode("append").parquet(path)


def land_positions(responses: DataFrame, target_path: str, load_time: dt.datetime | None = None) -> None:
    """Parse position responses and append them to the raw position table."""
    append_table(parse_responses(responses, load_time), target_path)


def land_weather(
    responses: DataFrame, zones: DataFrame, target_path: str, load_time: dt.datetime | None = None
) -> None:
    """Tag, parse and append weather responses to the raw weather table."""
    append_table(parse_responses(tag_weather_responses(responses, zones), load_time), target_path)
