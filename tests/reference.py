"""Run a reference SQL file in DuckDB over a table folder and compare it with a job.

Rows are compared as multisets after normalizing types: decimals by value,
doubles to 9 places (NaN equal to NaN, -0.0 equal to 0.0), instants as naive UTC.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

import riskbars.plans

SQL_DIR = Path(riskbars.plans.__file__).parent / "sql"
TABLES = ("feed_bars", "raw_daily_prices", "raw_benchmark_prices", "universe", "sectors")


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def run_reference(name: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, 9)
        return 0.0 if r == 0 else r
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(df, name: str, folder: str) -> tuple[Counter, Counter]:
    """Rows only the job gives, and rows only the reference gives."""
    cols, ref_rows = run_reference(name, folder)
    got = normalized(tuple(r) for r in df.select(*cols).collect())
    want = normalized(ref_rows)
    return got - want, want - got
