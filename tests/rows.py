"""Small hand-built tables for the tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from panelforge.sources.tables import FEED_SCHEMA, MARKETINFO_COLUMNS, MARKETINFO_SCHEMA


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def bar(day: str, code: str, close, prev=None, volume=1000, status="TRADING", is_st=False, adj=1.0,
        updated: str | None = None, open_=None, high=None, low=None, name="NAME", amount=None):
    """One marketinfo row; prices as strings or numbers become decimals."""
    def dec(v):
        return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))
    c = dec(close)
    o = dec(open_ if open_ is not None else close)
    h = dec(high) if high is not None else (max(o, c) if o is not None and c is not None else None)
    lo = dec(low) if low is not None else (min(o, c) if o is not None and c is not None else None)
    amt = dec(amount) if amount is not None else (None if c is None or volume is None else dec(c * volume))
    return {
        "DT": d(day), "TRADE_CODE": code, "SEC_NAME": name, "OPEN": o, "HIGH": h, "LOW": lo, "CLOSE": c,
        "PREV_CLOSE": dec(prev), "VOLUME": volume, "AMOUNT": amt, "PCT_CHG": None, "TURN": None,
        "ADJ_FACTOR": adj, "TRADE_STATUS": status, "IS_ST": is_st,
        "UPDATE_TIME": ts(updated or f"{day} 16:00:00"),
    }


def marketinfo(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in MARKETINFO_COLUMNS) for r in rows], MARKETINFO_SCHEMA)


def calendar(spark, start: str, end: str, closed=()):
    """Every day from start to end; weekends and the listed days closed."""
    day, last, rows = d(start), d(end), []
    closed = {d(x) for x in closed}
    while day <= last:
        rows.append((day, day.weekday() < 5 and day not in closed))
        day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "CAL_DATE date, IS_OPEN boolean")


def feed_row(msg, batch, op, commit, day, code, close=None, prev=None, volume=None, is_st=False):
    def dec(v):
        return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))
    c = dec(close)
    return (msg, batch, op, ts(commit), d(day), code, c, c, c, c, dec(prev), volume,
            None if c is None or volume is None else dec(c * volume), None if op == "D" else is_st)


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)
