"""Visits kept by day: late pings, retried batches, and days that new pings leave alone. All pings are made up."""

import os
import random

from airtrail.operators.sessions import build_visits
from airtrail.streaming.visit_store import VisitStore
from tests.helpers import pings_df, rows_of

FIRST = [
    ("a1", "TST1", "Z", "2024-01-01 10:00:00"),
    ("a1", "TST1", "Z", "2024-01-01 23:50:00"),
    ("a2", None, "Z", "2024-01-01 12:00:00"),
    (None, "TST2", "Z", "2024-01-01 23:59:00"),
]
NEXT_DAY = [
    ("a1", "TST9", "Z", "2024-01-02 00:10:00"),  # goes on with the visit begun before midnight
    ("a1", "TST1", "Z", "2024-01-02 08:00:00"),
    ("a2", None, "Z", "2024-01-02 12:00:00"),
    (None, "TST2", "Z", "2024-01-02 00:00:00"),
]


def files_of_day(store, day):
    root = os.path.join(store.days_path, f"load_day={day}")
    return {(folder, name) for folder, _, names in os.walk(root) for name in names}


def test_new_pings_leave_earlier_days_alone(spark, scratch):
    store = VisitStore(spark, scratch, buckets=2)
    store.add(pings_df(spark, FIRST), 0)
    before = files_of_day(store, "2024-01-01")
    touched = store.add(pings_df(spark, NEXT_DAY), 1)
    assert before and files_of_day(store, "2024-01-01") == before
    assert set(touched) == {0, 1}
    assert rows_of(store.visits(), ["icao24", "callsign", "visit_id", "duration_minutes", "ping_count"]) == [
        ("a1", "TST1", 1, 0, 1),
        ("a1", "TST1", 2, 0, 1),
        ("a1", "TST1", 3, 0, 1),
        ("a1", "TST9", 2, 0, 1),
        ("a2", None, 1, 0, 1),
        ("a2", None, 2, 0, 1),
        (None, "TST2", 1, 1, 2),
    ]


def test_late_ping_shifts_the_numbers_of_later_days(spark, scratch):
    store = VisitStore(spark, scratch, buckets=2)
    store.add(pings_df(spark, NEXT_DAY), 0)
    store.add(pings_df(spark, FIRST), 1)
    assert rows_of(store.visits()) == rows_of(build_visits(pings_df(spark, FIRST + NEXT_DAY)))


def test_retried_batch_counts_once(spark, scratch):
    store = VisitStore(spark, scratch, buckets=2)
    store.add(pings_df(spark, FIRST), 0)
    store.add(pings_df(spark, NEXT_DAY), 1)
    once = rows_of(store.visits())
    store.add(pings_df(spark, NEXT_DAY), 1)
    assert rows_of(store.visits()) == once == rows_of(build_visits(pings_df(spark, FIRST + NEXT_DAY)))


def test_any_order_of_arrival_gives_the_batch_result(spark, scratch):
    draw = random.Random(7)
    pings = [
        (draw.choice(["a1", "a2", None]), draw.choice(["TST1", "TST2", None]), draw.choice("YZ"),
         f"2024-01-0{draw.randint(1, 4)} {draw.choice([0, 1, 12, 22, 23]):02}:{draw.randint(0, 59):02}:{draw.randint(0, 59):02}")
        for _ in range(300)
    ]
    store = VisitStore(spark, scratch, buckets=2)
    for batch in range(3):
        store.add(pings_df(spark, pings[batch::3]), batch)
    assert rows_of(store.visits()) == rows_of(build_visits(pings_df(spark, pings)))
