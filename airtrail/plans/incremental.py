"""Incremental staging of position snapshots into a stored pings table.

Each run stages only the raw rows strictly later than the latest load time
already held by the stored pings. The mark comes from staged pings, so a
snapshot without aircraft never advances it, and a late row at or before the
mark is skipped. New pings are appended with no merge key;
``backfill_pings`` adds what the mark skipped later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail.operators.staging import payload_variant, stage_pings, state_count
from airtrail.session import new_work_dir


def newer_than_mark(raw: DataFrame, target_pings: DataFrame) -> DataFrame:
    """Raw rows strictly later than the target's latest ``loaded_at``; all rows if it has none.

    The mark is an uncorrelated scalar subquery, evaluated once per query.
    """
    mark = target_pings.agg(F.max("loaded_at")).scalar()
    return raw.where(F.coalesce(F.col("loaded_at") > mark, F.lit(True)))


def _stored_pings(spark: SparkSession, target_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(target_path)
    except Exception as error:  # a missing table reads as "no table yet"
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def append_new_pings(raw: DataFrame, target_path: str) -> None:
    """Stage the raw rows newer than the stored pings' mark and append them.

    A missing or empty target is a first run and stages every row; a rerun
    with no new rows appends nothing.
    """
    spark = raw.sparkSession
    stored = _stored_pings(spark, target_path)
    pings = stage_pings(raw if stored is None else newer_than_mark(raw, stored))
    pings.write.mode("append").parquet(target_path)


def skipped_pings(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """The pings of all raw rows that are not in the stored table, repeats counted.

    Stored pings all come from raw rows, so a snapshot whose number of pings agrees is complete. Only
    the others are parsed in full and compared ping by ping; of two equal raw rows with one staged
    copy, the other copy's pings remain.
    """
    snapshot = ["loaded_at", "source_zone"]
    expected = raw.select(*snapshot, state_count(payload_variant(F.col("raw_payload"))).alias("n"))
    counts = expected.union(stored.groupBy(*snapshot).agg(-F.count("*")))
    open_ = counts.groupBy(*snapshot).agg(F.sum("n").alias("missing")).where("missing <> 0").select(*(F.col(c).alias(f"open_{c}") for c in snapshot))

    def of_open(rows: DataFrame) -> DataFrame:
        return rows.join(open_, [rows[c].eqNullSafe(open_[f"open_{c}"]) for c in snapshot], "left_semi")

    return stage_pings(of_open(raw)).exceptAll(of_open(stored))


def backfill_pings(raw: DataFrame, target_path: str) -> DataFrame:
    """Append the pings that the stored table lacks, and return them.

    They are written aside first, so the table never grows while it is compared. A second run finds
    nothing to add, also after a run that stopped before or after its append.
    """
    spark = raw.sparkSession
    stored = _stored_pings(spark, target_path)
    missing = stage_pings(raw) if stored is None else skipped_pings(raw, stored)
    aside = f"{new_work_dir(spark, 'backfill')}/pings"
    missing.write.parquet(aside)
    added = spark.read.schema(missing.schema).parquet(aside)
    added.write.mode("append").parquet(target_path)
    return added
