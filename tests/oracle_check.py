"""Comparing a job's rows with the rows of its DuckDB reference SQL."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["log_records", "case_records", "keyed_lines", "variant_lines", "artefact_records", "events"]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(got, want, label):
    g, w = Counter(got), Counter(want)
    missing, extra = list((w - g).elements())[:5], list((g - w).elements())[:5]
    assert not missing and not extra, f"{label}: {len(got)} vs {len(want)} rows; missing {missing}; extra {extra}"
