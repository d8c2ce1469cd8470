"""Compare a Spark query with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["campaign_view", "view_step", "participant", "participant_update", "tenant_list", "dashboard_report"]


def duckdb_rows(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _canon(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, (decimal.Decimal, float)):
        return round(float(value), 6)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    if hasattr(value, "item"):
        return _canon(value.item())
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def _rows(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return Counter(tuple(_canon(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def compare(spark_df, sql_df: pd.DataFrame, ignore: tuple[str, ...] = ("created",)) -> list:
    """Differences between the two results as ``(side, row)`` pairs."""
    columns = [c for c in spark_df.columns if c not in ignore]
    assert sorted(columns) == sorted(c for c in sql_df.columns if c not in ignore), (columns, list(sql_df.columns))
    got = _rows(spark_df.toPandas(), columns)
    want = _rows(sql_df, columns)
    missing = list((want - got).items())[:5]
    extra = list((got - want).items())[:5]
    return [("missing", r) for r in missing] + [("extra", r) for r in extra]
