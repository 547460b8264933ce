"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import decimal
import json
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("agegroup", "county", "edition", "viewercategory", "participants", "viewers",
          "votes", "vote_batches", "docstore", "vote_maps")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        v = float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return json.dumps({k: _norm(x) for k, x in v.asDict().items()}, sort_keys=True)
    if isinstance(v, dict):
        return json.dumps({str(k): _norm(x) for k, x in sorted(v.items())}, sort_keys=True)
    if isinstance(v, (list, tuple, np.ndarray)):
        items = list(v)
        if items and all(type(x) is tuple and len(x) == 2 for x in items):
            return json.dumps({str(k): _norm(x) for k, x in sorted(items)}, sort_keys=True)
        return json.dumps([_norm(x) for x in items])
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def normalized(rows: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: json.dumps(r, default=str))


def assert_same(df, root: str, sql: str, ordered: bool = False) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    if ordered:
        left = [tuple(_norm(v) for v in r) for r in s_rows]
        right = [tuple(_norm(v) for v in r) for r in d_rows]
    else:
        left, right = normalized(s_rows), normalized(d_rows)
    if left != right:
        missing = [r for r in right if r not in left][:5]
        extra = [r for r in left if r not in right][:5]
        raise AssertionError(f"{len(left)} spark rows vs {len(right)} duckdb rows; "
                             f"missing {missing}; extra {extra}")
    return len(left)


def physical_plan(df) -> str:
    """The physical plan text that ``explain()`` prints."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()
