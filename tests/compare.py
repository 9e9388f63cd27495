"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

SOURCE_TABLES = [
    "aircrafts",
    "airlines",
    "airports",
    "airport_countries",
    "hotel",
    "customer_snapshots",
    "flight_bookings",
    "hotel_bookings",
    "flight_sales",
    "hotel_sales",
    "load_markers",
]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL over the source tables registered as views; (columns, rows)."""
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        # A large sum of doubles depends on the order of its terms beyond ten digits.
        return round(v, 9) if abs(v) < 1e4 else float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_rows, reference_rows, limit: int = 5) -> str:
    """Empty when both sides hold the same rows (in any order), else a short report."""
    a, b = normalized(spark_rows), normalized(reference_rows)
    if a == b:
        return ""
    only_spark = list((a - b).elements())[:limit]
    only_ref = list((b - a).elements())[:limit]
    return (
        f"spark {sum(a.values())} rows, reference {sum(b.values())} rows\n"
        f"only in spark: {only_spark}\nonly in reference: {only_ref}"
    )


__all__ = ["diff", "duckdb_rows", "dt"]
