"""Feed-quality checks on the raw position and weather snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtrail.functions.timeutil import epoch_micros, minute_boundaries, truncate_hour
from airtrail.operators.sessions import GAP_MINUTES
from airtrail.operators.staging import payload_variant, stage_pings, state_count, states_array
from airtrail.session import shared_root

#: Raw rows that one task compares at once; a row holds a whole snapshot.
BLOCK_ROWS = 16_384


def aircraft_per_snapshot(raw: DataFrame) -> DataFrame:
    """Per raw row: states, distinct aircraft, airborne states, states without position.

    Computed with array functions on each row's own states, so no shuffle is
    needed and repeated rows give repeated output rows.
    """
    parsed = raw.select(
        "loaded_at", "source_zone", states_array(payload_variant(F.col("raw_payload"))).alias("_states")
    )
    elements = F.col("_states")
    icaos = F.transform(elements, lambda e: F.variant_get(e, "$[0]", "string"))
    airborne = F.filter(elements, lambda e: F.coalesce(F.variant_get(e, "$[8]", "boolean") == F.lit(False), F.lit(False)))
    no_position = F.filter(
        elements,
        lambda e: F.variant_get(e, "$[5]", "double").isNull() | F.variant_get(e, "$[6]", "double").isNull(),
    )

    def count_of(array):
        return F.when(elements.isNull(), F.lit(0)).otherwise(F.size(array)).cast("long")

    return parsed.select(
        "loaded_at",
        "source_zone",
        count_of(elements).alias("state_count"),
        count_of(F.array_compact(F.array_distinct(icaos))).alias("aircraft_count"),
        count_of(airborne).alias("airborne_count"),
        count_of(no_position).alias("no_position_count"),
    )


_ROW_KEY = ["loaded_at", "source_zone", "_hash", "_length"]


def exact_repeats(raw: DataFrame) -> DataFrame:
    """Groups of identical raw rows occurring more than once, with their ``copies``.

    Rows are first grouped by (load time, zone, 64-bit payload hash, payload
    length), which moves only small keys through the shuffle. Only rows of
    groups seen more than once are then compared on the exact payload text, so
    a hash collision can never count distinct rows as repeats, and payloads
    that are not repeated are never shuffled.
    """
    keyed = raw.select(
        "loaded_at",
        "source_zone",
        "raw_payload",
        F.xxhash64("raw_payload").alias("_hash"),
        F.length("raw_payload").alias("_length"),
    )
    suspects = keyed.groupBy(*_ROW_KEY).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    candidates = keyed.join(suspects, _ROW_KEY, "left_semi")
    return (
        candidates.groupBy("loaded_at", "source_zone", "raw_payload")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def feed_volume_by_zone_day(raw: DataFrame) -> DataFrame:
    """Per (zone, load date): snapshots, empty ones, states, aircraft, repeated rows.

    Each payload is parsed once. Exploding with an outer explode keeps one row
    for an empty snapshot, so one pass yields snapshot, state and aircraft
    counts: a first aggregate per (zone, date, icao24) combines map-side, and
    a second one per (zone, date) counts its non-null aircraft groups.
    """
    parsed = raw.select(
        "source_zone",
        F.to_date("loaded_at").alias("load_date"),
        F.posexplode_outer(states_array(payload_variant(F.col("raw_payload")))).alias("_pos", "_state"),
    )
    per_aircraft = parsed.groupBy(
        "source_zone", "load_date", F.variant_get("_state", "$[0]", "string").alias("icao24")
    ).agg(
        F.count_if(F.col("_pos").isNull() | (F.col("_pos") == 0)).alias("_snapshots"),
        F.count_if(F.col("_pos").isNull()).alias("_empty"),
        F.count_if(F.col("_pos").isNotNull()).alias("_states"),
    )
    counts = per_aircraft.groupBy("source_zone", "load_date").agg(
        F.sum("_snapshots").cast("long").alias("snapshot_count"),
        F.sum("_empty").cast("long").alias("empty_snapshots"),
        F.sum("_states").cast("long").alias("state_count"),
        F.count("icao24").alias("aircraft_count"),
    )
    repeats = exact_repeats(raw).groupBy("source_zone", F.to_date("loaded_at").alias("load_date")).agg(
        F.sum(F.col("copies") - 1).cast("long").alias("_repeated")
    )
    return counts.join(repeats, ["source_zone", "load_date"], "left").select(
        "source_zone",
        "load_date",
        "snapshot_count",
        "empty_snapshots",
        "state_count",
        "aircraft_count",
        F.coalesce(F.col("_repeated"), F.lit(0)).cast("long").alias("repeated_rows"),
    )


def repeated_polls(raw: DataFrame) -> DataFrame:
    """Raw rows landed more than once, compared on all three columns exactly."""
    return exact_repeats(raw).select(
        "loaded_at",
        "source_zone",
        "copies",
        state_count(payload_variant(F.col("raw_payload"))).alias("state_count"),
    )


def late_position_polls(located: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows at or before the latest load time of an earlier non-empty row.

    ``located`` carries ``_file`` and ``_row`` (see ``airtrail.sources.tables.with_file_position``). Rows are
    compared in blocks of ``block_rows`` within their file; only a row count and the latest time of each block
    are put in order across blocks. The narrow rows are checkpointed, so each response is parsed once.
    """
    shared_root(located.sparkSession)
    nonempty_time = F.when(state_count(payload_variant(F.col("raw_payload"))) > 0, F.col("loaded_at"))
    block = F.floor(F.col("_row") / block_rows)
    rows = located.select("_file", block.alias("_block"), "_row", "loaded_at", "source_zone", nonempty_time.alias("_ne")).checkpoint()
    earlier_blocks = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_rows"), F.max("_ne").alias("_latest")).select(
        "_file",
        "_block",
        F.coalesce(F.sum("_rows").over(earlier_blocks), F.lit(0)).alias("_rows_before"),
        F.max("_latest").over(earlier_blocks).alias("_mark_before"),
    )
    in_block = Window.partitionBy("_file", "_block").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    marked = rows.withColumn("_mark_in_block", F.max("_ne").over(in_block)).join(blocks, ["_file", "_block"]).withColumn(
        "mark", F.greatest("_mark_in_block", "_mark_before")
    )
    return marked.where(F.col("loaded_at") <= F.col("mark")).select(
        (F.col("_rows_before") + F.col("_row") - F.col("_block") * block_rows).cast("long").alias("arrival_rank"),
        "loaded_at",
        "source_zone",
        "mark",
        ((epoch_micros("mark") - epoch_micros("loaded_at")) / F.lit(1_000_000.0)).alias("lag_seconds"),
    )


def weather_coverage_by_zone(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone of the zone table: readings, first and last, longest gap, site flag."""
    times = readings.where(F.col("source_zone").isNotNull()).groupBy("source_zone", "loaded_at").agg(
        F.count(F.lit(1)).alias("_n")
    )
    order = Window.partitionBy("source_zone").orderBy("loaded_at")
    gaps = times.withColumn("_gap", minute_boundaries(F.lag("loaded_at").over(order), F.col("loaded_at")))
    per_zone = gaps.groupBy("source_zone").agg(
        F.sum("_n").cast("long").alias("reading_count"),
        F.min("loaded_at").alias("first_reading"),
        F.max("loaded_at").alias("last_reading"),
        F.max("_gap").cast("long").alias("longest_gap_minutes"),
    )
    sites = zones.select(
        "source_zone", (F.col("site_lat").isNotNull() & F.col("site_lon").isNotNull()).alias("has_site")
    )
    return sites.join(per_zone, "source_zone", "left").select(
        "source_zone",
        F.coalesce(F.col("reading_count"), F.lit(0)).cast("long").alias("reading_count"),
        "first_reading",
        "last_reading",
        "longest_gap_minutes",
        "has_site",
    )


def hourly_weather_by_zone(readings: DataFrame) -> DataFrame:
    """Per (zone, hour of load time): readings, means, most rain, least visibility."""
    return readings.where(F.col("source_zone").isNotNull()).groupBy(
        "source_zone", truncate_hour("loaded_at").alias("reading_hour")
    ).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.avg("wind_speed_kmh").alias("avg_wind_speed_kmh"),
        F.max("precipitation_mm").alias("max_precipitation_mm"),
        F.min("visibility_m").alias("min_visibility_m"),
    )


def position_feed_outages(raw: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Times longer than `gap_minutes` without a position row of a zone, and the aircraft seen at both edges.

    An aircraft found before and after an outage is counted as two visits only because the zone wasn't
    polled. Only the snapshots at the edges are parsed and exploded.
    """
    times = raw.select("source_zone", "loaded_at").distinct()
    previous = F.lag("loaded_at").over(Window.partitionBy("source_zone").orderBy("loaded_at"))
    gaps = times.select("source_zone", previous.alias("outage_start"), F.col("loaded_at").alias("outage_end"))
    outages = gaps.withColumn("gap_minutes", minute_boundaries("outage_start", "outage_end")).where(F.col("gap_minutes") > gap_minutes)
    edges = F.explode(F.array(*(F.struct(F.col(c).alias("loaded_at"), F.lit(c == "outage_end").alias("after")) for c in ("outage_start", "outage_end"))))
    edges = outages.select("source_zone", "outage_start", edges.alias("edge")).select("source_zone", "outage_start", "edge.*")
    at_edges = raw.join(edges.select("source_zone", "loaded_at").distinct(), ["source_zone", "loaded_at"], "left_semi")
    aircraft = stage_pings(at_edges).where("icao24 is not null").select("source_zone", "loaded_at", "icao24").distinct()
    seen = edges.join(aircraft, ["source_zone", "loaded_at"]).groupBy("source_zone", "outage_start", "icao24").agg(
        F.count_if(~F.col("after")).alias("before"), F.count_if("after").alias("after")
    )
    counts = seen.groupBy("source_zone", "outage_start").agg(
        F.sum("before").alias("aircraft_before"), F.sum("after").alias("aircraft_after"), F.sum(F.col("before") * F.col("after")).alias("split_visits")
    )
    names = ["aircraft_before", "aircraft_after", "split_visits"]
    return outages.join(counts, ["source_zone", "outage_start"], "left").select(
        "source_zone", "outage_start", "outage_end", "gap_minutes", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in names)
    )
