"""Compare a Spark DataFrame with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["farms", "animals", "animal_daily", "robot_scores", "milk_diversions",
          "milking_robots", "robot_visits", "robot_states", "calvings", "robot_alarms"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.time() == dt.time():
        return v.date()
    return v


def _rows(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, sql: str, base_dir: str, rel: float = 1e-9) -> int:
    """Same multiset of rows (floats to ``rel``); returns the row count."""
    columns = spark_df.columns
    got = _rows([r.asDict() for r in spark_df.collect()], columns)
    ref = duck(base_dir).execute(sql).fetchdf()
    ref = ref.astype(object).where(pd.notnull(ref), None)
    assert list(ref.columns) == columns, (list(ref.columns), columns)
    want = _rows(ref.to_dict("records"), columns)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (c, g, w)
            else:
                assert a == b, (c, g, w)
    return len(got)
