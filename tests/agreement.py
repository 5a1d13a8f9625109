"""Helpers to compare a Spark result with an independent DuckDB statement."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["road_segments_in", "road_segments_th", "helmet_zones_in", "helmet_zones_th", "density_cells_in"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return out


def spark_rows(df, columns: list[str]) -> list[tuple]:
    out = []
    for r in df.select(*columns).collect():
        vals = []
        for x in r:
            if isinstance(x, float) and math.isnan(x):
                vals.append(None)
            elif hasattr(x, "tzinfo") and x is not None and getattr(x, "tzinfo", None) is not None:
                vals.append(pd.Timestamp(x).tz_convert("UTC").tz_localize(None))
            elif hasattr(x, "year"):
                # datetimes and dates alike, as pandas reads both from DuckDB
                vals.append(pd.Timestamp(x))
            else:
                vals.append(x)
        out.append(tuple(vals))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (1, f"{v:030.9f}") for v in row)


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    for ra, rb in zip(sa, sb):
        for x, y in zip(ra, rb):
            if x is None or y is None:
                if x is not y and not (x is None and y is None):
                    return False, f"{ra} != {rb}"
            elif isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12):
                    return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, ""
