"""Run reference SQL in DuckDB over a folder of Parquet tables and compare
its rows with a Spark result as multisets."""

import collections
import datetime as dt
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes)) and getattr(v, "ndim", 0) == 1):
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat() + " 00:00:00.000000"
    if isinstance(v, (bool,)):
        return bool(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(frame: pd.DataFrame, columns) -> collections.Counter:
    frame = frame[list(columns)].astype(object)
    return collections.Counter(tuple(_norm(v) for v in row) for row in frame.itertuples(index=False, name=None))


def assert_same_rows(spark_df, duck: pd.DataFrame, columns=None) -> int:
    """Spark rows equal DuckDB rows as multisets (floats to 9 significant digits)."""
    pdf = spark_df.toPandas()
    columns = list(columns or pdf.columns)
    assert list(pdf.columns)[: len(columns)] == columns or set(columns) <= set(pdf.columns)
    assert set(columns) <= set(duck.columns), (columns, list(duck.columns))
    got, want = rows_of(pdf, columns), rows_of(duck, columns)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}; extra {extra}; missing {missing}")
    return sum(got.values())
