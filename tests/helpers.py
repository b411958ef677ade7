"""Result comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["csv_lines", "json_lines", "tick_events", "late_ticks", "sized_trades"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return (1, format(v.normalize(), "f") if v == v else "nan")
    if isinstance(v, (dt.datetime, dt.date)):
        return (1, v.isoformat())
    if isinstance(v, bool):
        return (1, str(int(v)))
    return (1, str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, other_rows, label: str = "") -> None:
    a = normalized(spark_rows)
    b = normalized(other_rows)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:5]
        only_b = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{label}: {len(a)} vs {len(b)} rows; only in spark: {only_a}; only in other: {only_b}"
        )
