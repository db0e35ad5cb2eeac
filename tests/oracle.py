"""Compare a Spark result with the result of DuckDB SQL over the same Parquet tables.

Both sides are reduced to multisets of plain Python values, so row order never matters and
types that print differently in the two engines (decimals, dates, stamps) compare by value.
"""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "personal_info", "salaries", "insured_info", "insured_yearly_salary", "insured_transaction",
    "snapshot_lines", "feed_messages",
)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _plain(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else format(v.normalize(), "f")
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _norm_decimal_text(v):
    if isinstance(v, str):
        try:
            d = decimal.Decimal(v)
        except decimal.InvalidOperation:
            return v
        return format(d.normalize(), "f") if d.is_finite() else v
    return v


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm_decimal_text(_plain(v)) for v in r) for r in rows)


def assert_same_rows(df, sql: str, folder: str) -> None:
    """The Spark frame and the SQL return the same columns and the same bag of rows."""
    cols, want = duck_rows(sql, folder)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = multiset(df.collect())
    exp = multiset(want)
    if got != exp:
        extra = list((got - exp).items())[:5]
        missing = list((exp - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs sql {sum(exp.values())}; "
            f"only in spark {extra}; only in sql {missing}"
        )
