"""Compare a Spark job's result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(data_dir: str, tables, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_pydatetime()
    if isinstance(v, dt.date):  # DuckDB hands dates over as timestamps
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating, float)):
        return round(float(v), 9)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalized_rows(pdf: pd.DataFrame, columns) -> list[tuple]:
    rows = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None
                                             else 0) for x in r))


def diff(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 5) -> str:
    a, b = set(spark_rows), set(sql_rows)
    only_a = sorted(a - b, key=str)[:limit]
    only_b = sorted(b - a, key=str)[:limit]
    return (f"spark={len(spark_rows)} sql={len(sql_rows)} "
            f"only_spark={only_a} only_sql={only_b}")
