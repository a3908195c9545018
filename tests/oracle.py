"""Run a DuckDB statement over the input tables and compare with a Spark result."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ("position_polls", "weather_polls", "zone_boxes", "airline_codes")


def duck(tables_dir: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        source = f"{path}/**/*.parquet" if os.path.isdir(path) else path
        con.execute(f"create view {name} as select * from read_parquet('{source}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _same(a, b) -> bool:
    """Equal values; numbers may differ by the order in which they were summed."""
    if isinstance(a, (float, decimal.Decimal)) and isinstance(b, (float, decimal.Decimal)):
        return math.isclose(a, b, rel_tol=1e-9) or math.isnan(a) and math.isnan(b)
    return a == b


def assert_same_rows(df: DataFrame, sql: str, tables_dir: str) -> None:
    rel = duck(tables_dir).sql(sql)
    assert list(df.columns) == list(rel.columns)
    got, want = (sorted(map(tuple, rows), key=lambda row: _key(map(_norm, row))) for rows in (df.collect(), rel.fetchall()))
    assert len(got) == len(want)
    different = [(g, w) for g, w in zip(got, want) if not all(map(_same, g, w))]
    assert not different
