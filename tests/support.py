"""Test support: run reference SQL in DuckDB and compare results with Spark's."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb
import pandas as pd

TABLES = ("sensor_messages", "device_types", "device_type_loads", "aggregate_messages")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


class Result:
    """Rows of a DuckDB statement as Python values, with their column names."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def run_sql(folder: str, sql: str) -> Result:
    cur = duck(folder).execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", (v - datetime(1970, 1, 1)) // pd.Timedelta(microseconds=1))
    if isinstance(v, date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(columns_in: list[str], rows: list[tuple], columns: list[str]) -> list[tuple]:
    idx = [columns_in.index(c) for c in columns]
    return [tuple(_norm_value(r[i]) for i in idx) for r in rows]


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(
    spark_df,
    expected: Result,
    key: list[str],
    rel_tol: float = 1e-9,
    abs_tol_cols: dict[str, float] | None = None,
    max_abs_tol_rows: float = 1.0,
) -> None:
    """Compare a Spark result with an expected pandas frame, as multisets keyed on ``key``.

    Columns in ``abs_tol_cols`` may differ by that absolute amount (the rounded
    mean at a tie), on at most ``max_abs_tol_rows`` of the rows.
    """
    abs_tol_cols = abs_tol_cols or {}
    cols = list(spark_df.columns)
    actual = [tuple(r) for r in spark_df.collect()]
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a_rows = sorted(rows_of(cols, actual, cols), key=lambda r: repr([r[cols.index(k)] for k in key]))
    e_rows = sorted(rows_of(expected.columns, expected.rows, cols), key=lambda r: repr([r[cols.index(k)] for k in key]))
    assert len(a_rows) == len(e_rows), f"{len(a_rows)} rows, expected {len(e_rows)}"
    loose = 0
    for ra, re_ in zip(a_rows, e_rows):
        for c, x, y in zip(cols, ra, re_):
            if _close(x, y, rel_tol):
                continue
            if c in abs_tol_cols and x is not None and y is not None and abs(x - y) <= abs_tol_cols[c] + 1e-9:
                loose += 1
                continue
            raise AssertionError(f"column {c}: {x!r} != {y!r}\n  row {ra}\n  expected {re_}")
    assert loose <= max(1, max_abs_tol_rows * len(a_rows)), f"{loose} rows differ within tolerance"
