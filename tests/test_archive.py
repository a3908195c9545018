"""The raw archive: every row once per occurrence, and only changed days written again."""

import datetime as dt

from airtrail.plans import archive
from tests.helpers import position_polls_df, rows_of


def test_only_days_with_new_rows_are_rewritten(spark):
    first = [("2024-01-01 10:00:00", "Z", '{"é": 1}'), ("2024-01-01 10:00:00", "Z", '{"é": 1}'), ("2024-01-02 00:00:00", "Y", "{}")]
    state = lambda rows: {r["load_date"].day: r for r in archive.archive_feed(position_polls_df(spark, rows), "trial", file_bytes=10).collect()}
    stored = lambda: rows_of(spark.table("staging.trial_archive").drop("load_date"))
    before = state(first)
    assert {d: (r["row_count"], r["payload_bytes"]) for d, r in before.items()} == {1: (2, 18), 2: (1, 2)}
    assert stored() == rows_of(position_polls_df(spark, first))
    assert state(first) == before
    late = [*first, ("2024-01-01 09:00:00", "Z", "{}"), ("2024-01-03 09:00:00", "Z", "{}")]
    after = state(late)
    assert after[2] == before[2] and after[1]["version"] != before[1]["version"] and after[3]["row_count"] == 1
    assert stored() == rows_of(position_polls_df(spark, late))
    assert spark.table("staging.trial_archive").where(f"load_date = date'{dt.date(2024, 1, 1)}'").count() == 3
