"""The live portfolio value and change logs on small feeds made up here."""

from __future__ import annotations

import random

import pytest
from rows import bar, calendar, d, feed, feed_row, marketinfo, ts

from panelforge.operators import portfolio
from panelforge.operators.factors import traded_bars
from panelforge.sources.tables import FEED_SCHEMA
from panelforge.streaming import portfolio_value

DAY = "2024-01-08"
SHARES = "DT date, TRADE_CODE string, share double, nav double"
# Two stocks held half and half; C is not held. Message 3 is committed before 2 and arrives after it.
MESSAGES = [
    feed_row(1, 202401080935, "U", f"{DAY} 09:31:00", DAY, "A", "11.00", "10.00"),
    feed_row(2, 202401080945, "U", f"{DAY} 09:41:00", DAY, "b ", "9.00", "10.00"),
    feed_row(3, 202401081100, "U", f"{DAY} 09:36:00", DAY, "A", "12.00", "10.00"),
    feed_row(4, 202401080950, "U", f"{DAY} 09:44:59", DAY, "B", "9.50", "10.00"),
    feed_row(5, 202401080955, "D", f"{DAY} 09:50:00", DAY, "A"),
    feed_row(6, 202401080955, "U", f"{DAY} 09:51:00", DAY, "C", "20.00", "10.00"),
    feed_row(7, 202401090955, "U", "2024-01-09 09:51:00", DAY, "A", "20.00", "10.00"),
    feed_row(8, 202401081000, "U", f"{DAY} 09:56:00", DAY, "A", "10.00", None),
]
VALUES = [("09:30", 1, 0.05), ("09:35", 1, 0.10), ("09:40", 2, 0.075), ("09:50", 1, -0.025), ("09:55", 1, -0.025)]


def _follow(spark, shares, root, deliveries):
    """Deliver some messages, run the stream until it has none left, and so on."""
    for i, rows in enumerate(deliveries):
        feed(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/landing")
        portfolio_value.start(stream, shares, f"{root}/values", f"{root}/ckpt").awaitTermination()
    return sorted(tuple(r) for r in portfolio_value.values(spark, f"{root}/values").collect())


def test_value_follows_late_and_repeated_messages(spark, tmp_path):
    shares = spark.createDataFrame([(d(DAY), "A", 0.5, 2.0), (d(DAY), "B", 0.5, 2.0), (d("2024-01-09"), "A", 1.0, 2.0)], SHARES)
    whole = _follow(spark, shares, tmp_path / "whole", [MESSAGES])
    assert [(r[0], r[1], r[2]) for r in whole] == [(d(DAY), ts(f"{DAY} {t}:00"), n) for t, n, _ in VALUES]
    assert [r[3] for r in whole] == pytest.approx([x for *_, x in VALUES]) and [r[4] for r in whole] == pytest.approx([2 + 2 * x for *_, x in VALUES])
    # Single deliveries in any order, with copies and a restart before each, end in the very same rows.
    shuffled = MESSAGES + MESSAGES[:3]
    random.Random(6).shuffle(shuffled)
    assert _follow(spark, shares, tmp_path / "parts", [shuffled[:4], shuffled[4:7], shuffled[7:]]) == whole


def test_shares_are_those_of_the_evening_before(spark):
    """A doubles on Monday, so from Tuesday on it has two thirds; a session without bars yet has shares too."""
    cal = calendar(spark, "2024-01-01", "2024-01-21")
    traded = traded_bars(marketinfo(spark, [
        bar(day, code, price) for day, a in (("2024-01-05", 10), ("2024-01-08", 20), ("2024-01-09", 20)) for code, price in (("A", a), ("B", 10))]))
    signals = spark.createDataFrame([(c, 0.5, 1.0, d("2024-01-04"), d("2024-01-05")) for c in "AB"],
                                    "TRADE_CODE string, weight double, pred double, signal_date date, exec_date date")
    found = portfolio.held_shares(signals, traded, cal, d("2024-01-05"), d("2024-01-09")).orderBy("DT", "TRADE_CODE").collect()
    assert [(r.DT.day, r.TRADE_CODE, round(r.share, 9), round(r.nav, 9)) for r in found] == [
        (8, "A", 0.5, 1.0), (8, "B", 0.5, 1.0), (9, "A", 0.666666667, 1.5), (9, "B", 0.333333333, 1.5), (10, "A", 0.666666667, 1.5), (10, "B", 0.333333333, 1.5)]
