"""Differences between two states of the visit facts, and applying them to the older one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACT_KEY = ["icao24", "visit_id"]


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row for each fact that differs: change_type and the columns of the new state, or the old for a delete.

    Facts are matched on (icao24, visit_id), which each state holds once, with nulls equal. Both states
    are grouped together on that key, so each is shuffled once and unmatched facts need no outer join.
    """
    values = [c for c in new.columns if c not in FACT_KEY]
    row = F.struct(*values)
    both = old.select(*FACT_KEY, row.alias("old"), F.lit(None).cast(new.select(row).schema[0].dataType).alias("new")).union(
        new.select(*FACT_KEY, F.lit(None).cast(old.select(row).schema[0].dataType), row)
    )
    matched = both.groupBy(*FACT_KEY).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    kind = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(~F.col("old").eqNullSafe(F.col("new")), "update")
    changed = matched.withColumn("change_type", kind).where("change_type is not null").withColumn("row", F.coalesce("new", "old"))
    return changed.select("change_type", *(c if c in FACT_KEY else F.col("row")[c].alias(c) for c in new.columns))


def apply_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """The newer state, from the older one and the changes between them."""
    keys = changes.select(*(F.col(c).alias(f"changed_{c}") for c in FACT_KEY))
    same = [state[c].eqNullSafe(keys[f"changed_{c}"]) for c in FACT_KEY]
    return state.join(keys, same, "left_anti").union(changes.where("change_type <> 'delete'").select(state.columns))
