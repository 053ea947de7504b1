"""Compare a Spark result with a DuckDB result as unordered bags of rows."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pandas as pd

TABLES = ["catalog_variants", "feed_products", "shop_pages", "search_requests", "product_picks", "brand_registry"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    return con


def _norm(v, digits: int):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    if isinstance(v, float):
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows(values, digits: int) -> list[tuple]:
    out = [tuple(_norm(x, digits) for x in r) for r in values]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, con, sql: str, digits: int = 6) -> None:
    cols = spark_df.columns
    got = rows([tuple(r) for r in spark_df.collect()], digits)
    res = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    want = rows(res, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"
