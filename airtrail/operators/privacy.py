"""Identifier masking for readers of the visit facts.

Only the administrator role sees every value. For any other role, facts of
unrecognized airlines show a fixed mask instead of the aircraft address and
callsign; every other column stays visible. Spark has no column policies, so
this produces a redacted dataset to publish, not access control.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADMIN_ROLE = "ACCOUNTADMIN"
MASK_TEXT = "***MASKED***"
MASKED_COLUMNS = ("icao24", "callsign")


def mask_identifiers(
    facts: DataFrame,
    role: str,
    columns: Sequence[str] = MASKED_COLUMNS,
    unknown: str = "Unknown",
) -> DataFrame:
    """Facts as ``role`` reads them; the role comparison is case-sensitive.

    Apply it last, after every window, join and sort: it never changes which
    rows exist, and a NULL callsign of an unknown airline reads as the mask too.
    """
    if role == ADMIN_ROLE:
        return facts
    hidden = F.col("airline_name") == F.lit(unknown)
    replaced = {c: F.when(hidden, F.lit(MASK_TEXT)).otherwise(F.col(c)) for c in columns}
    return facts.withColumns(replaced)


def audit_identifier_mask(facts: DataFrame, unknown: str = "Unknown") -> DataFrame:
    """Callsign prefixes and countries that give a masked aircraft away.

    The mask leaves both columns visible. Where all masked facts with the same two values, at least two of
    them, belong to one aircraft, a reader can follow it. The result names neither aircraft nor callsign.
    Facts are combined per zone first, so a common pair isn't gathered in one task.
    """
    pair = ["callsign_prefix", "origin_country"]
    per_zone = facts.where(F.col("airline_name") == unknown).groupBy(*pair, "source_zone").agg(
        F.count("*").alias("visits"),
        F.count("icao24").alias("addressed"),
        F.min("icao24").alias("least"),
        F.max("icao24").alias("most"),
        F.min("visit_start").alias("first_seen"),
        F.max("visit_end").alias("last_seen"),
    )
    pairs = per_zone.groupBy(*pair).agg(
        F.sum("visits").alias("visit_count"),
        F.count("source_zone").alias("zone_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("addressed").alias("addressed"),
        F.min("least").alias("least"),
        F.max("most").alias("most"),
    )
    followed = pairs.where("visit_count >= 2 and addressed = visit_count and least = most")
    return followed.select(*pair, "visit_count", "zone_count", "first_seen", "last_seen")
