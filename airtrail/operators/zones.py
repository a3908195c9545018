"""Point-in-box zone assignment and zone overlap, through a grid equi-join.

Boxes and points are mapped to square grid cells. A box is listed once per
cell it touches, a point falls in one cell, and the exact inclusive box test
runs only on pairs that share a cell. The cell table grows with the number of
zones, not with the data, so the large side is never compared with every box.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


CELL_DEGREES = 0.5
_BOUNDS = ["lat_min", "lat_max", "lon_min", "lon_max"]


def _cell(value: Column, cell_degrees: float) -> Column:
    return F.floor(value / F.lit(cell_degrees)).cast("long")


def zone_cells(zones: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """One row per (zone, grid cell) the zone's box touches; boxes with a NULL bound are skipped."""
    complete = zones.where(
        F.col("lat_min").isNotNull() & F.col("lat_max").isNotNull()
        & F.col("lon_min").isNotNull() & F.col("lon_max").isNotNull()
    )
    return complete.select(
        "source_zone",
        *_BOUNDS,
        F.explode(
            F.sequence(_cell(F.col("lat_min"), cell_degrees), _cell(F.col("lat_max"), cell_degrees))
        ).alias("_lat_cell"),
    ).select(
        "*",
        F.explode(
            F.sequence(_cell(F.col("lon_min"), cell_degrees), _cell(F.col("lon_max"), cell_degrees))
        ).alias("_lon_cell"),
    )


def _inside(lat: Column, lon: Column) -> Column:
    return (
        (F.col("lat_min") <= lat) & (lat <= F.col("lat_max")) & (F.col("lon_min") <= lon) & (lon <= F.col("lon_max"))
    )


def assign_zones(pings: DataFrame, zones: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """One row per ping and containing box; edges inclusive, exact on doubles.

    A ping in two overlapping boxes gives two rows; one in no box, or with a
    NULL coordinate, gives none.
    """
    cells = zone_cells(zones, cell_degrees).withColumnRenamed("source_zone", "assigned_zone")
    located = pings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "loaded_at",
        "icao24",
        "callsign",
        "latitude",
        "longitude",
        F.col("source_zone").alias("polled_zone"),
        _cell(F.col("latitude"), cell_degrees).alias("_lat_cell"),
        _cell(F.col("longitude"), cell_degrees).alias("_lon_cell"),
    )
    joined = located.join(cells, ["_lat_cell", "_lon_cell"], "inner").where(
        _inside(F.col("latitude"), F.col("longitude"))
    )
    return joined.select("loaded_at", "icao24", "callsign", "latitude", "longitude", "polled_zone", "assigned_zone")


def overlapping_zones(zones: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Pairs of distinct zones whose boxes intersect, touching included, zone_a < zone_b.

    Each pair is emitted only from the cell holding the south-west corner of
    the intersection, so no pair is produced twice and no DISTINCT is needed.
    """
    cells = zone_cells(zones, cell_degrees)
    a = cells.select(*[F.col(c).alias(f"a_{c}") for c in cells.columns])
    b = cells.select(*[F.col(c).alias(f"b_{c}") for c in cells.columns])
    pairs = a.join(
        b,
        (F.col("a__lat_cell") == F.col("b__lat_cell"))
        & (F.col("a__lon_cell") == F.col("b__lon_cell"))
        & (F.col("a_source_zone") < F.col("b_source_zone")),
    )
    lat_lo = F.greatest("a_lat_min", "b_lat_min")
    lat_hi = F.least("a_lat_max", "b_lat_max")
    lon_lo = F.greatest("a_lon_min", "b_lon_min")
    lon_hi = F.least("a_lon_max", "b_lon_max")
    hits = pairs.where(
        (lat_lo <= lat_hi)
        & (lon_lo <= lon_hi)
        & (F.col("a__lat_cell") == _cell(lat_lo, cell_degrees))
        & (F.col("a__lon_cell") == _cell(lon_lo, cell_degrees))
    )
    return hits.select(
        F.col("a_source_zone").alias("zone_a"),
        F.col("b_source_zone").alias("zone_b"),
        (lat_hi - lat_lo).alias("overlap_lat"),
        (lon_hi - lon_lo).alias("overlap_lon"),
    )


def pings_outside_polled_zone(pings: DataFrame, zones: DataFrame) -> DataFrame:
    """Per ping zone: pings, pings without position, whether the zone is known, pings outside its box."""
    boxes = zones.select(F.col("source_zone").alias("_zone"), *_BOUNDS, F.lit(True).alias("_known"))
    joined = pings.join(boxes, pings["source_zone"] == boxes["_zone"], "left")
    has_position = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    outside = has_position & ~_inside(F.col("latitude"), F.col("longitude"))
    grouped = joined.groupBy("source_zone").agg(
        F.count(F.lit(1)).alias("ping_count"),
        F.count_if(~has_position).alias("no_position_count"),
        F.max(F.coalesce(F.col("_known"), F.lit(False))).alias("zone_known"),
        F.count_if(F.coalesce(outside, F.lit(False))).alias("outside_count"),
    )
    return grouped.withColumn(
        "outside_count", F.when(F.col("zone_known"), F.col("outside_count")).cast("long")
    )


#: Cells of the finest map level have sides of 1/64 degree; each coarser level doubles them.
FINEST_LEVEL = 6


def traffic_map(pings: DataFrame, finest: int = FINEST_LEVEL) -> DataFrame:
    """Pings, aircraft, pings on the ground, mean altitude and speed per map cell, at every level of detail.

    Cells at level n are squares with sides of 1/2^n degree. Pings without a valid position are left out.
    Pings are combined per aircraft and finest cell first. An aircraft's cells are then ordered so that those in
    one coarser cell are neighbours, at every level; the first of them counts the aircraft there. So no task
    holds the aircraft of all levels.
    """
    located = pings.where("latitude between -90 and 90 and longitude between -180 and 180")
    cell = {name: F.floor(F.col(c) * F.lit(float(1 << finest))) for name, c in (("x", "longitude"), ("y", "latitude"))}
    fine = located.groupBy(cell["x"].alias("x"), cell["y"].alias("y"), "icao24").agg(
        F.count("*").alias("pings"),
        F.count_if("on_ground").alias("grounded"),
        *(part for c in ("baro_altitude", "velocity") for part in (F.sum(c).alias(f"{c}_sum"), F.count(c).alias(f"{c}_n"))),
    )
    # Two bits for each level below 0, the coarsest first: where in its parent cell the cell lies.
    bits = [F.shiftleft(F.shiftright(c, k).bitwiseAND(1), 2 * k + high) for k in range(finest) for high, c in enumerate("xy")]
    place = reduce(Column.bitwiseOR, bits, F.lit(0).cast("long"))
    whole_degree = Window.partitionBy("icao24", F.shiftright("x", finest), F.shiftright("y", finest)).orderBy("place")
    fine = fine.withColumn("place", place).withColumn("moved", F.col("place").bitwiseXOR(F.lag("place").over(whole_degree)))
    levels = fine.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(finest))))
    coarser = F.pow(F.lit(2.0), F.lit(finest) - F.col("level"))
    first = F.col("moved").isNull() | (F.col("moved") >= coarser * coarser)
    return levels.groupBy("level", *(F.floor(F.col(c) / coarser).alias(f"cell_{c}") for c in "xy")).agg(
        F.sum("pings").alias("ping_count"),
        F.count_if(F.col("icao24").isNotNull() & first).alias("aircraft_count"),
        F.sum("grounded").alias("ground_ping_count"),
        F.try_divide(F.sum("baro_altitude_sum"), F.sum("baro_altitude_n")).alias("avg_altitude_m"),
        F.try_divide(F.sum("velocity_sum"), F.sum("velocity_n")).alias("avg_velocity_ms"),
    )
