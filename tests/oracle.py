"""Compare a query's DataFrame with its reference SQL run on DuckDB.

The reference SQL files live in ``ticktide/sql`` and read the market tables
as DuckDB views named after the tables. Rows are compared as multisets;
doubles are compared to 1e-6 relative tolerance.
"""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

from ticktide.plans import jobs, reports, streams, upkeep

SQL_DIR = Path(__file__).resolve().parent.parent / "ticktide" / "sql"
TABLES = ["tick_snapshots", "hour_snapshots", "ticks_raw", "bars_raw", "item_catalog",
          "recipe_sheets", "shop_listings"]
# Queries whose registered form writes through the gold table.
WRITERS = {"recipe_profit": jobs.recipe_profit_gold}


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def query_function(name: str):
    if name in WRITERS:
        return WRITERS[name]
    for module in (reports, jobs, upkeep, streams):
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


def duckdb_rows(folder: str, name: str, sql: str | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql or (SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def compare(spark_df, folder: str, name: str, sql: str | None = None) -> str | None:
    """None when equal, else a short description of the difference."""
    cols, expected = duckdb_rows(folder, name, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        return f"columns differ: {got_cols} vs {cols}"
    got = Counter(tuple(_norm(v) for v in r) for r in spark_df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in expected)
    if got == want:
        return None
    extra = list((got - want).elements())[:3]
    missing = list((want - got).elements())[:3]
    return (f"{sum(got.values())} rows vs {sum(want.values())}; "
            f"unexpected {extra}; missing {missing}")
