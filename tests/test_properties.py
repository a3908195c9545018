"""Properties over random made-up pings and readings, checked against brute force."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from airtrail import schemas
from airtrail.operators import sessions, weather

BASE = dt.datetime(2024, 1, 1, 21)  # six hours from here pass midnight
ZONES = ["A", "B", None]
pings_strategy = st.lists(
    st.tuples(
        st.sampled_from(["x1", "x2", None]),
        st.sampled_from(["C1", "C2", None]),
        st.sampled_from(ZONES[:2]),
        st.integers(min_value=0, max_value=6 * 3600),
        st.integers(min_value=0, max_value=999_999),
    ),
    min_size=1,
    max_size=40,
)
readings_strategy = st.lists(
    st.tuples(st.sampled_from(ZONES), st.integers(min_value=-3600, max_value=9 * 3600),
              st.sampled_from([None, 1.0, 2.0])),
    max_size=12,
)


def _minute(t: dt.datetime) -> int:
    return int((t - BASE).total_seconds() // 60)


def brute_visits(rows):
    """Sessionize in plain Python: distinct times per aircraft and zone, 30-boundary rule."""
    by_key = {}
    for icao, cs, zone, t in rows:
        by_key.setdefault((icao, zone), set()).add(t)
    visit_of = {}
    for key, times in by_key.items():
        visit, previous = 0, None
        for t in sorted(times):
            if previous is None or _minute(t) - _minute(previous) > 30:
                visit += 1
            visit_of[(key, t)] = visit
            previous = t
    out = {}
    for icao, cs, zone, t in rows:
        k = (icao, cs, zone, visit_of[((icao, zone), t)])
        lo, hi, n = out.get(k, (t, t, 0))
        out[k] = (min(lo, t), max(hi, t), n + 1)
    return {k: (lo, hi, _minute(hi) - _minute(lo), n) for k, (lo, hi, n) in out.items()}


def _pings(spark, raw):
    rows = [(icao, cs, zone, BASE + dt.timedelta(seconds=s, microseconds=us)) for icao, cs, zone, s, us in raw]
    df = spark.createDataFrame(
        [(t, zone, icao, cs, "Testland", None, None, None, None, None) for icao, cs, zone, t in rows], schemas.PINGS
    )
    return rows, df


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=pings_strategy, parts=st.sampled_from([1, 3]))
def test_visits_equal_brute_force(spark, raw, parts):
    rows, df = _pings(spark, raw)
    got = {
        (r["icao24"], r["callsign"], r["source_zone"], r["visit_id"]): (
            r["visit_start"], r["visit_end"], r["duration_minutes"], r["ping_count"])
        for r in sessions.build_visits(df.repartition(parts)).collect()
    }
    assert got == brute_visits(rows)
    assert sum(v[3] for v in got.values()) == len(rows)


def _second(t):
    return int((t - BASE).total_seconds() // 1)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=pings_strategy, readings=readings_strategy, width=st.sampled_from([60, 3600, 10**9]))
def test_nearest_weather_equals_brute_force(spark, raw, readings, width):
    _, df = _pings(spark, raw)
    rdf = spark.createDataFrame(
        [(BASE + dt.timedelta(seconds=s), z, temp, 1.0, 0.0, 0.0, 0.0) for z, s, temp in readings], schemas.READINGS
    )
    visits = sessions.build_visits(df)
    got = {
        (r["icao24"], r["callsign"], r["source_zone"], r["visit_id"]): (r["weather_loaded_at"], r["temperature_c"])
        for r in weather.attach_nearest_weather(visits, rdf, bucket_seconds=width).collect()
    }
    assert len(got) == visits.count()
    for r in visits.collect():
        candidates = [
            (abs(_second(BASE + dt.timedelta(seconds=s)) - _second(r["visit_start"])), BASE + dt.timedelta(seconds=s),
             temp is None, temp if temp is not None else 0.0)
            for z, s, temp in readings if z is not None and z == r["source_zone"]
        ]
        key = (r["icao24"], r["callsign"], r["source_zone"], r["visit_id"])
        if not candidates:
            assert got[key] == (None, None)
        else:
            best = min(candidates)
            assert got[key] == (best[1], None if best[2] else best[3])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=pings_strategy, old=readings_strategy, new=readings_strategy)
def test_new_readings_move_only_visits_in_reach(spark, raw, old, new):
    _, df = _pings(spark, raw)

    def frame(readings):
        return spark.createDataFrame(
            [(BASE + dt.timedelta(seconds=s), z, temp, 1.0, 0.0, 0.0, 0.0) for z, s, temp in readings],
            schemas.READINGS,
        )

    visits = sessions.build_visits(df)
    key = ["icao24", "callsign", "source_zone", "visit_id"]

    def nearest(readings):
        return {
            tuple(r[k] for k in key): (r["weather_loaded_at"], r["temperature_c"])
            for r in weather.attach_nearest_weather(visits, readings).collect()
        }

    before, after = nearest(frame(old)), nearest(frame(old + new))
    moved = {k for k in before if before[k] != after[k]}
    reach = weather.reading_reach(frame(new), frame(old))
    in_reach = {tuple(r[k] for k in key) for r in weather.visits_in_reach(visits, reach).collect()}
    assert moved <= in_reach
