"""Verdicts on made-up bad responses, repair of skipped snapshots, and publishing that fails."""

import json
import os

import pytest
from airtrail.operators.staging import explode_states, stage_pings, stage_readings
from airtrail.plans.incremental import append_new_pings, backfill_pings
from tests.helpers import at, position_payload, position_polls_df, rows_of

STATE = ["a1", "X1 ", None, None, None, 1, 2.5, None, False, 0]
POSITIONS = {
    "malformed": ["", "{", "not json", '{"states": [}'],
    "wrong_type": ['{"states": 5}', '{"states": {"a": 1}}', '{"states": "[]"}', position_payload([None]), position_payload([STATE, "x"]),
                   position_payload([STATE, [5]]), position_payload([["a1", "X1", None, None, None, "1.5"]]), position_payload([[*STATE[:8], 1]])],
    "good": ['{"states": null}', "{}", position_payload([]), position_payload([STATE, []]), "[1]", position_payload([[*STATE, "any", {"more": 1}]])],
}
WEATHER = {
    "malformed": ["nope"],
    "wrong_type": ['{"current": 3}', '{"current": []}', '{"current": {"visibility": "10"}}', '{"current": {"cloud_cover": true}}'],
    "good": ["{}", '{"current": null}', '{"current": {}}', '{"current": {"visibility": null, "time": "10:00", "temperature_2m": 3}}'],
}


def test_null_in_place_of_a_state_fails(spark):
    raw = position_polls_df(spark, [("2024-01-01 10:00:00", "Z", '{"states": [null]}')])
    for stage in (explode_states, stage_pings):
        with pytest.raises(Exception, match="a state takes a JSON array"):
            stage(raw).collect()


def test_backfill_adds_the_copies_that_the_mark_skipped(spark, scratch):
    payload = lambda *icaos: json.dumps({"states": [[i, "X1 "] for i in icaos]})
    first = [("2024-01-01 10:00:00", "Z", payload("a", "a")), ("2024-01-01 11:00:00", "Z", payload("b"))]
    late = [first[0], ("2024-01-01 10:00:00", "Z", payload("c")), ("2024-01-01 10:30:00", "Y", payload("d")), ("2024-01-01 10:40:00", "Y", payload())]
    target = os.path.join(scratch, "pings")
    append_new_pings(position_polls_df(spark, first), target)
    everything = position_polls_df(spark, [*first, *late, ("2024-01-01 12:00:00", "Z", payload("e"))])
    append_new_pings(everything, target)
    assert sorted(r["icao24"] for r in backfill_pings(everything, target).collect()) == ["a", "a", "c", "d"]
    assert rows_of(spark.read.parquet(target)) == rows_of(stage_pings(everything))
    assert backfill_pings(everything, target).count() == 0
    assert backfill_pings(everything, os.path.join(scratch, "new")).count() == 8
