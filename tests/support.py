"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "beneficiary_2008", "beneficiary_2009", "beneficiary_2010", "inpatient_claims",
    "outpatient_claims", "carrier_claims", "drug_events", "landing_lines",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (np.floating,)):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, np.datetime64):
        return _norm(pd.Timestamp(v))
    return v


def rows_of(pdf: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in pdf[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, "", 0))
        elif isinstance(v, bool):
            out.append((0, "b", int(v)))
        elif isinstance(v, (int, float)):
            out.append((0, "n", round(float(v), 6)))
        elif isinstance(v, dt.datetime):
            out.append((0, "t", v.isoformat()))
        elif isinstance(v, dt.date):
            out.append((0, "t", dt.datetime(v.year, v.month, v.day).isoformat()))
        else:
            out.append((0, "s", str(v)))
    return tuple(out)


def _dateish(a, b):
    # DuckDB returns dates as timestamps in pandas; compare by calendar date.
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b and a.time() == dt.time(0)
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return _dateish(b, a)
    return None


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    d = _dateish(a, b)
    if d is not None:
        return d
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b) and type(a) is type(b) or a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_matches(spark_df, con, sql: str, ordered: bool = False, rel=1e-9):
    """Spark result equals the DuckDB result of ``sql`` (as multisets unless ``ordered``)."""
    cols = spark_df.columns
    got = rows_of(spark_df.toPandas(), cols)
    exp_pdf = con.sql(sql).df()
    assert list(exp_pdf.columns) == cols, (list(exp_pdf.columns), cols)
    exp = rows_of(exp_pdf, cols)
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        for c, a, b in zip(cols, g, e):
            assert same_value(a, b, rel=rel), (c, a, b, g, e)
