"""Helpers comparing Spark results with DuckDB statements of the same query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "corpus_lines",
    "inbound_sms",
    "filter_scores",
    "reviewed_sms",
    "word_vectors",
    "classifier_models",
    "car_specs",
    "range_bounds",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, digits) + 0.0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (1, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x, digits) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return (1, float(v))
    return (1, v)


def normalise(rows, digits=9):
    return sorted(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(root: str, sql: str):
    return duck(root).execute(sql).fetchall()


def assert_same(df, root: str, sql: str, digits: int = 9):
    got = normalise(spark_rows(df), digits)
    want = normalise(duck_rows(root, sql), digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
