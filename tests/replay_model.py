"""A plain-Python model of the incremental fact replay, for comparison.

It restates the rules directly, row by row, on small data: per run date the
source is the latest delivery per key, customers are hashed from their
latest snapshot so far, the calendar spans the staged dates +-365 days, and
later runs delete-and-insert staged rows strictly after the watermark.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import duckdb

OPEN_WATERMARK = dt.date(1900, 1, 1)


def _rows(path: str) -> list[dict]:
    rel = duckdb.sql(f"SELECT * FROM read_parquet('{path}')")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def _text(v) -> str:
    if v is None:
        return ""
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def customer_hash(r: dict) -> str:
    parts = [str(r["customer_id"])] + [
        _text(r[c])
        for c in (
            "customer_first_name",
            "customer_family_name",
            "customer_gender",
            "customer_birth_date",
            "customer_country",
            "customer_phone_number",
        )
    ]
    return hashlib.md5("||".join(parts).encode()).hexdigest()


def _latest(rows: list[dict], key, run_date) -> dict:
    out = {}
    for r in sorted((r for r in rows if r["extract_date"] <= run_date), key=lambda r: r["extract_date"]):
        out[key(r)] = r
    return out


def _key(d: dt.date | None):
    return None if d is None else d.year * 10000 + d.month * 100 + d.day


def replay(source_dir: str, flights: bool):
    """Final stored fact rows and per-run statistics of the incremental replay."""
    fb = _rows(f"{source_dir}/flight_bookings.parquet")
    hb = _rows(f"{source_dir}/hotel_bookings.parquet")
    snaps = _rows(f"{source_dir}/customer_snapshots.parquet")
    run_dates = sorted({r["snapshot_date"] for r in snaps})
    stored: dict = {}
    stats = []
    for i, d in enumerate(run_dates):
        cur_f = _latest(fb, lambda r: (r["trip_id"], r["flight_number"], r["seat_number"]), d)
        cur_h = _latest(hb, lambda r: r["trip_id"], d)
        stg_f = [r for r in cur_f.values() if r["price"] is not None]
        stg_h = [r for r in cur_h.values() if r["price"] is not None]
        dates = [r["departure_date"] for r in stg_f] + [r["check_in_date"] for r in stg_h] + [r["check_out_date"] for r in stg_h]
        dates = [x for x in dates if x is not None]
        lo = min(dates) if dates else dt.date(2020, 1, 1)
        hi = max(dates) if dates else dt.date(2030, 12, 31)
        first, last = lo - dt.timedelta(days=365), hi + dt.timedelta(days=365)
        latest_snap = {}
        for r in sorted((r for r in snaps if r["snapshot_date"] <= d), key=lambda r: r["snapshot_date"]):
            latest_snap[r["customer_id"]] = customer_hash(r)

        def in_cal(x):
            return x is not None and first <= x <= last

        def build(r):
            sk = latest_snap.get(r["customer_id"])
            price = Decimal(r["price"]).quantize(Decimal("0.01"))
            if flights:
                bk = hashlib.md5(f"{r['trip_id']}|{r['flight_number']}|{r['seat_number']}".encode()).hexdigest()
                return bk, (
                    bk, r["trip_id"], r["flight_number"], r["seat_number"],
                    _key(r["departure_date"]) if in_cal(r["departure_date"]) else None, sk,
                    r["airport_src"], r["airport_dst"], r["airline_id"], r["aircraft_id"],
                    r["travel_class"], r["flight_duration"], price,
                )
            return r["trip_id"], (
                r["trip_id"], sk,
                _key(r["check_in_date"]) if in_cal(r["check_in_date"]) else None,
                _key(r["check_out_date"]) if in_cal(r["check_out_date"]) else None,
                r["hotel_id"], price, r["breakfast_included"],
            )

        staged = stg_f if flights else stg_h
        date_col = "departure_date" if flights else "check_in_date"
        if i == 0:
            stored = dict(build(r) for r in staged)
            continue
        key_pos = 4 if flights else 2
        keys = [row[key_pos] for row in stored.values() if row[key_pos] is not None]
        days = [dt.date(k // 10000, k // 100 % 100, k % 100) for k in keys]
        days = [x for x in days if first <= x <= last]
        w = max(days) if days else OPEN_WATERMARK
        delta = [r for r in staged if r[date_col] is not None and r[date_col] > w]
        for r in delta:
            k, row = build(r)
            stored[k] = row
        delivered = [r for r in staged if r["extract_date"] == d]
        stats.append(
            (
                d, w, len(delivered), len(delta),
                sum(1 for r in delivered if r[date_col] is None or r[date_col] <= w),
                sum(1 for r in delivered if r[date_col] == w),
            )
        )
    return list(stored.values()), stats
