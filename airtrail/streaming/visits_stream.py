"""Closed visits from a ping stream, sessionized per aircraft and zone.

Sessions follow the batch rule: consecutive distinct ping times whose
minute-boundary gap is at most ``gap_minutes`` belong together. A session is
closed once the event-time watermark passes its last minute plus the gap, and
is then emitted as one row per distinct (callsign, origin_country).

State is held per hash slot of (icao24, source_zone), not per key: Spark calls
the state function once per slot and micro-batch, so the fixed cost of a call
is paid per slot instead of per aircraft. Each slot's state maps its keys to
their open sessions' bounds and, per callsign/country pair, the first and last
ping time and the ping count. Its size therefore follows the number of open
sessions and distinct callsigns, never the number of pings, even for a key
that carries a large share of the feed. The pings of a micro-batch are reduced
per (key, minute, callsign, country) with one vectorized group-by before they
touch state.

The slot count is part of the state layout: keep it fixed for the life of a
checkpoint, and choose it a few times larger than the cores that run the
stream.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType

from airtrail.functions.timeutil import MICROS_PER_MINUTE, epoch_micros, floor_div, from_epoch_micros, to_instant

GAP_MINUTES = 30
LATENESS = "48 hours"
STATE_SLOTS = 512

# The state function runs in Python workers; shipping this module's code by
# value means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STATE_SCHEMA = StructType([StructField("sessions", StringType(), True)])
_EMIT_SCHEMA = StructType(
    [
        StructField("icao24", StringType(), True),
        StructField("callsign", StringType(), True),
        StructField("origin_country", StringType(), True),
        StructField("source_zone", StringType(), True),
        StructField("start_us", LongType(), True),
        StructField("end_us", LongType(), True),
        StructField("ping_count", LongType(), True),
    ]
)
_GROUP_COLUMNS = ["icao24", "source_zone", "_minute", "callsign", "origin_country"]


def _none(value):
    return None if value is None or (isinstance(value, float) and pd.isna(value)) else value


def _minute_atoms(batches: Iterator[pd.DataFrame]) -> dict[str, dict[int, dict[str, list]]]:
    """New pings reduced to {key: {minute: {pair: [callsign, country, first_us, last_us, count]}}}."""
    frames = [pdf for pdf in batches if len(pdf)]
    atoms: dict[str, dict[int, dict[str, list]]] = {}
    if not frames:
        return atoms
    pings = pd.concat(frames, ignore_index=True)
    pings["_minute"] = pings["_us"] // MICROS_PER_MINUTE
    reduced = (
        pings.groupby(_GROUP_COLUMNS, dropna=False, sort=False)["_us"]
        .agg(["min", "max", "size"])
        .reset_index()
    )
    for icao24, zone, minute, callsign, country, first_us, last_us, count in reduced.itertuples(
        index=False, name=None
    ):
        callsign, country = _none(callsign), _none(country)
        key = json.dumps([_none(icao24), _none(zone)])
        pairs = atoms.setdefault(key, {}).setdefault(int(minute), {})
        pairs[json.dumps([callsign, country])] = [callsign, country, int(first_us), int(last_us), int(count)]
    return atoms


def _merge_pairs(into: dict[str, list], other: dict[str, list]) -> None:
    for pair, stats in other.items():
        if pair in into:
            old = into[pair]
            old[2] = min(old[2], stats[2])
            old[3] = max(old[3], stats[3])
            old[4] += stats[4]
        else:
            into[pair] = list(stats)


def _merge_sessions(sessions: list[list], gap_minutes: int) -> list[list]:
    """Sessions of one key merged where a start lies within the gap of the previous end."""
    sessions.sort(key=lambda s: s[0])
    merged: list[list] = []
    for start, end, pairs in sessions:
        if merged and start - merged[-1][1] <= gap_minutes:
            merged[-1][1] = max(merged[-1][1], end)
            _merge_pairs(merged[-1][2], pairs)
        else:
            merged.append([start, end, dict(pairs)])
    return merged


def _sessionize(gap_minutes: int):
    def update(slot: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        by_key: dict[str, list] = json.loads(state.get[0]) if state.exists else {}
        if not state.hasTimedOut:
            for key, minutes in _minute_atoms(batches).items():
                by_key.setdefault(key, []).extend([minute, minute, pairs] for minute, pairs in minutes.items())
        watermark_ms = state.getCurrentWatermarkMs()
        still_open: dict[str, list] = {}
        next_close = None
        rows = []
        for key, sessions in by_key.items():
            icao24, zone = json.loads(key)
            for session in _merge_sessions(sessions, gap_minutes):
                closes_at = (session[1] + gap_minutes + 1) * 60_000
                if closes_at <= watermark_ms:
                    rows.extend(
                        (icao24, stats[0], stats[1], zone, stats[2], stats[3], stats[4])
                        for stats in session[2].values()
                    )
                else:
                    still_open.setdefault(key, []).append(session)
                    next_close = closes_at if next_close is None else min(next_close, closes_at)
        if still_open:
            state.update((json.dumps(still_open),))
            state.setTimeoutTimestamp(next_close)
        else:
            state.remove()
        if rows:
            yield pd.DataFrame(rows, columns=[f.name for f in _EMIT_SCHEMA.fields])

    return update


def closed_visits(
    ping_stream: DataFrame,
    gap_minutes: int = GAP_MINUTES,
    lateness: str = LATENESS,
    state_slots: int = STATE_SLOTS,
) -> DataFrame:
    """Stream of closed visits without visit numbers (those need the whole history).

    Columns: icao24, callsign, origin_country, source_zone, visit_start,
    visit_end, duration_minutes, ping_count. Runs in append mode.
    """
    timed = ping_stream.select(
        "icao24",
        "source_zone",
        "callsign",
        "origin_country",
        epoch_micros("loaded_at").alias("_us"),
        to_instant("loaded_at").alias("_event_time"),
        F.pmod(F.xxhash64("icao24", "source_zone"), F.lit(state_slots)).alias("_slot"),
    ).withWatermark("_event_time", lateness)
    emitted = timed.groupBy("_slot").applyInPandasWithState(
        _sessionize(gap_minutes),
        _EMIT_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    start = from_epoch_micros(F.col("start_us"))
    end = from_epoch_micros(F.col("end_us"))
    return emitted.select(
        "icao24",
        "callsign",
        "origin_country",
        "source_zone",
        start.alias("visit_start"),
        end.alias("visit_end"),
        (floor_div(F.col("end_us"), MICROS_PER_MINUTE) - floor_div(F.col("start_us"), MICROS_PER_MINUTE)).alias(
            "duration_minutes"
        ),
        "ping_count",
    )
