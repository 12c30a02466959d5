"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).df()
    con.close()
    return out


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        return pd.Timestamp(value)
    if isinstance(value, datetime.datetime) and not isinstance(value, pd.Timestamp):
        value = pd.Timestamp(value)
    if isinstance(value, pd.Timestamp):
        return value.tz_convert(None) if value.tzinfo else value
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    if pd.isna(value) if not isinstance(value, (list, tuple, dict)) else False:
        return None
    return value


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in frame.itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered: bool = False, tol: float = 1e-6):
    got_pdf = spark_df.toPandas()
    want_pdf = duckdb_frame(data_dir, sql)
    assert list(got_pdf.columns) == list(want_pdf.columns), (list(got_pdf.columns), list(want_pdf.columns))
    got = rows_of(got_pdf)
    want = rows_of(want_pdf)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=tol, abs_tol=tol), (g, w)
            elif hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, str):
                assert pd.Timestamp(a) == pd.Timestamp(b), (g, w)
            else:
                assert a == b, (g, w)
    return got_pdf
