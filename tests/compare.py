"""Order-insensitive comparison of a DataFrame with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = (
    "invoice_lines", "return_lines", "order_lines", "customers", "routes", "prices", "categories",
    "supervisors", "account_groups", "calendar", "corrections", "receipts",
)


def duck(root: str | Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return format(v.quantize(Decimal("0.000001")), "f")
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return format(round(v, 6) + 0.0, ".9g")
    if isinstance(v, int):
        return str(v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def rows_of_df(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_sql(root, sql: str) -> tuple[list[str], Counter]:
    cur = duck(root).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def assert_same(df, root, sql: str) -> None:
    cols, expected = rows_of_sql(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of_df(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(got.values())} rows vs {sum(expected.values())} expected; "
        f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
    )
