"""Choices and snapshots that may only depend on what was known at the time."""

from __future__ import annotations

import datetime as dt

from rows import calendar, d

from panelforge.operators import feed, model, portfolio
from panelforge.operators import selection as sel
from panelforge.plans.baskets import MOMENTUM_FACTOR, STAND_IN_FACTOR, select_baskets
from panelforge.sources.jdbc import delta_predicates


def test_penalty_ignores_labels_learned_later(spark):
    """One penalty ranks stocks rightly at first, the other later; only later choices may notice."""
    weeks = [d("2024-01-04") + dt.timedelta(days=7 * i) for i in range(5)]
    codes = ["A", "B", "C", "D"]
    scores = spark.createDataFrame(
        [(w, c, lam, float(i if lam == 0.1 else -i)) for w in weeks for i, c in enumerate(codes) for lam in (0.1, 1.0)],
        "signal_date date, TRADE_CODE string, lambda double, pred double")

    def choices(turn: int) -> list[float]:
        samples = spark.createDataFrame(
            [(w, c, float(i if k < turn else -9 * i), w + dt.timedelta(days=8)) for k, w in enumerate(weeks) for i, c in enumerate(codes)],
            "signal_date date, TRADE_CODE string, label double, next_exec_date date")
        return [r["lambda"] for r in model.penalties_known_by_date(scores, samples, default=0.5).orderBy("signal_date").collect()]

    assert choices(5) == [0.5, 0.5, 0.1, 0.1, 0.1]
    assert choices(3) == choices(5)
    assert choices(1)[:3] == choices(5)[:3] and choices(0)[2] == 1.0


def test_basket_follows_the_given_score(spark):
    cal = calendar(spark, "2024-01-01", "2024-01-07")
    assert (MOMENTUM_FACTOR, STAND_IN_FACTOR) == ("alpha_003", "alpha_005")
    bars = spark.createDataFrame(
        [(d(day), code, "n", 10.0, 10.0, 10.0, 10.0, 10.0, 100, False, "TRADING") for day in ("2024-01-03", "2024-01-04", "2024-01-05") for code in ("600001.SH", "600002.SH")],
        "DT date, TRADE_CODE string, SEC_NAME string, OPEN double, HIGH double, LOW double, CLOSE double, PREV_CLOSE double, "
        "VOLUME long, IS_ST boolean, TRADE_STATUS string").selectExpr("* except (CLOSE, PREV_CLOSE)", "cast(CLOSE as decimal(12,2)) CLOSE",
                                                                        "cast(PREV_CLOSE as decimal(12,2)) PREV_CLOSE")
    scored = spark.createDataFrame([(d("2024-01-04"), "600001.SH", False, 0.1), (d("2024-01-04"), "600002.SH", False, 0.2)],
                                   "DT date, TRADE_CODE string, IS_ST boolean, pred double")
    assert [r.TRADE_CODE for r in sel.latest_signal(select_baskets(bars, cal, scored, 1).signals).collect()] == ["600002.SH"]


def test_old_rows_are_fetched_without_a_mark():
    first, *others = delta_predicates(None, d("2025-12-31"), ["A"], slices=3)
    assert first.startswith("DT <= ") and all(p.startswith("DT >= ") for p in others)


def test_feed_state_is_read_in_exchange_time(spark):
    feed_rows = spark.sql("""SELECT 1L MSG_ID, 'U' OP, timestamp_ntz'2025-12-15 14:50:00' COMMIT_TS, date'2025-12-15' DT, 'A' TRADE_CODE,
        1.0 OPEN, 1.0 HIGH, 1.0 LOW, 1.0 CLOSE, 1.0 PREV_CLOSE, 1L VOLUME, 1.0 AMOUNT, false IS_ST""")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        assert feed.state_as_of(feed_rows, dt.datetime(2025, 12, 15, 14, 50)).count() == 1
        assert feed.state_as_of(feed_rows, dt.datetime(2025, 12, 15, 14, 49, 59)).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_backtest_of_one_session_and_a_shallow_drawdown(spark):
    schema = "DT date, ret double, nav double"
    one = portfolio.performance_summary(spark.createDataFrame([(d("2024-01-05"), 0.0, 1.0)], schema)).first()
    assert one.sessions == 0 and one.total_return == 0.0 and one.annual_return is None
    dip = 1.0 - 2**-42
    found = portfolio.drawdown_periods(spark.createDataFrame(
        [(d("2024-01-05"), 0.0, 1.0), (d("2024-01-08"), dip - 1, dip), (d("2024-01-09"), 1 / dip - 1, 1.0)], schema)).collect()
    assert [(r.peak_dt, r.trough_dt, r.recovery_dt) for r in found] == [(d("2024-01-05"), d("2024-01-08"), d("2024-01-09"))]
