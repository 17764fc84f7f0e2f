"""Compare a Spark job with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from salesmart.plans import sql as reference_sql
from salesmart.sources.schemas import RAW_SCHEMAS


def duckdb_rows(base: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in RAW_SCHEMAS:
        path = os.path.join(base, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(reference_sql.load(name))
    cols = [d[0] for d in result.description]
    return cols, result.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value != 0 else decimal.Decimal(0)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, float) and value == 0:
        return 0.0
    return value


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, (float, decimal.Decimal)) and isinstance(b, (float, decimal.Decimal)):
        return abs(float(a) - float(b)) <= tol + 1e-9 * max(abs(float(a)), abs(float(b)))
    return a == b


def _key(row):
    return tuple((v is not None, str(v)) for v in row)


def assert_matches(df: DataFrame, base: str, name: str, tol: float = 0.0, ordered: bool = False) -> None:
    """Row-for-row equality (as multisets unless ``ordered``), numbers within ``tol``."""
    cols, expected = duckdb_rows(base, name)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"{name}: {len(got)} rows, expected {len(exp)}"
    if not ordered:
        got.sort(key=_key)
        exp.sort(key=_key)
    bad = [(g, e) for g, e in zip(got, exp) if not all(_close(a, b, tol) for a, b in zip(g, e))]
    assert not bad, f"{name}: {len(bad)} differing rows, first {bad[:3]}"
