"""Run SQL in DuckDB over a folder of Parquet tables and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import pandas as pd


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    return pd.DataFrame(rows, columns=cols)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalized_rows(rows, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def compare(spark_df, folder: str, sql: str) -> tuple[bool, str]:
    """Compare a Spark DataFrame with DuckDB's result of ``sql`` as multisets of rows."""
    cols = spark_df.columns
    expected = duckdb_frame(folder, sql)
    missing = [c for c in cols if c not in expected.columns]
    if missing:
        return False, f"oracle lacks columns {missing}"
    got = normalized_rows(spark_rows(spark_df), cols)
    exp = normalized_rows(expected.to_dict("records"), cols)
    if got == exp:
        return True, f"{len(got)} rows equal"
    gs, es = set(got), set(exp)
    only_g = [r for r in got if r not in es][:5]
    only_e = [r for r in exp if r not in gs][:5]
    return False, f"spark {len(got)} rows, oracle {len(exp)} rows; only spark {only_g}; only oracle {only_e}"
