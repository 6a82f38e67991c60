"""Shared helpers: run reference SQL in DuckDB and compare results with Spark's."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb
import numpy as np
import pandas as pd

from tradelake.plans.reference import reference_sql

TABLES = ("trade_messages", "trade_base", "exchange_regions")


def data_dir(name: str) -> str:
    """A folder of test tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    root = os.environ["TEST_DATA_DIR"]
    if name == "odd":
        return os.path.join(os.path.dirname(root.rstrip("/")), "odd") if not os.path.isdir(
            os.path.join(root, "odd")) else os.path.join(root, "odd")
    return os.path.join(root, name)


def duckdb_result(tables_dir: str, name: str) -> pd.DataFrame:
    return duckdb_rows(tables_dir, reference_sql(name))


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, date):
        return ("ts", datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, (np.ndarray, list, tuple)):
        return ("l", tuple(_cell(x) for x in v))
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return float(v)
    if isinstance(v, (float, np.floating)):
        return float(v)
    if isinstance(v, bytes):
        return v.decode()
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_cell(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def spark_frame(df) -> pd.DataFrame:
    """Collect a Spark DataFrame to pandas without Arrow type surprises."""
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def compare(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Differences between a Spark result and an expected pandas frame (empty when equal)."""
    got = spark_frame(spark_df)
    problems = []
    if list(got.columns) != list(expected.columns):
        problems.append(f"columns {list(got.columns)} != {list(expected.columns)}")
        common = [c for c in expected.columns if c in got.columns]
    else:
        common = list(expected.columns)
    a = sorted(_rows(got, common), key=_key)
    b = sorted(_rows(expected, common), key=_key)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    bad = 0
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: {x} vs {y}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
