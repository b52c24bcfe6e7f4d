"""Calendar, limit prices and basket selection on small hand-built tables."""

from __future__ import annotations

from decimal import Decimal

from rows import bar, calendar, d, marketinfo

from panelforge.operators import calendar as cal_ops
from panelforge.operators import selection as sel
from panelforge.plans.baskets import select_baskets


def test_weekly_schedule_friday_holiday_and_unfinished_week(spark):
    cal = calendar(spark, "2024-01-01", "2024-01-14", closed=["2024-01-12"])
    got = {(r.week_start, r.signal_date, r.exec_date) for r in cal_ops.weekly_schedule(cal).collect()}
    assert got == {(d("2024-01-01"), d("2024-01-04"), d("2024-01-05")),
                   (d("2024-01-08"), d("2024-01-10"), d("2024-01-11"))}
    short = calendar(spark, "2024-01-01", "2024-01-10")
    assert [r.exec_date for r in cal_ops.weekly_schedule(short).collect()] == [d("2024-01-05")]


def test_session_pairs_skip_closed_days(spark):
    cal = calendar(spark, "2024-01-05", "2024-01-09")
    got = sorted((r.signal_date, r.exec_date) for r in cal_ops.session_pairs(cal).collect())
    assert got == [(d("2024-01-05"), d("2024-01-08")), (d("2024-01-08"), d("2024-01-09"))]


def test_limit_prices_by_board_status_and_date(spark):
    rows = [
        bar("2024-01-02", "000001.SZ", "1.26", prev="1.15"),
        bar("2024-01-03", "000001.SZ", "1.27", prev="1.15"),
        bar("2024-01-02", "000002.SZ", "10.50", prev="10.00", is_st=True),
        bar("2020-08-21", "300001.SZ", "11.00", prev="10.00"),
        bar("2020-08-24", "300001.SZ", "11.00", prev="10.00"),
        bar("2024-01-02", "688001.SH", "12.00", prev="10.00"),
        bar("2024-01-02", "830001.BJ", "12.99", prev="10.00"),
        bar("2024-01-02", "600001.SH", "20.00", prev="10.00", status="NEW_LISTING"),
        bar("2024-01-02", "600002.SH", "10.00", prev=None),
    ]
    flags = {(r.DT.isoformat(), r.TRADE_CODE): (r.limit_price, r.limit_up)
             for r in sel.limit_up_flags(marketinfo(spark, rows)).collect()}
    assert flags[("2024-01-02", "000001.SZ")] == (Decimal("1.27"), False)
    assert flags[("2024-01-03", "000001.SZ")] == (Decimal("1.27"), True)
    assert flags[("2024-01-02", "000002.SZ")] == (Decimal("10.50"), True)
    assert flags[("2020-08-21", "300001.SZ")] == (Decimal("11.00"), True)
    assert flags[("2020-08-24", "300001.SZ")] == (Decimal("12.00"), False)
    assert flags[("2024-01-02", "688001.SH")] == (Decimal("12.00"), True)
    assert flags[("2024-01-02", "830001.BJ")] == (Decimal("13.00"), False)
    assert flags[("2024-01-02", "600001.SH")] == (None, False)
    assert flags[("2024-01-02", "600002.SH")] == (None, None)


def _basket_case(spark, limit_up_on_t):
    codes = ["000001.SZ", "000002.SZ", "000003.SZ", "000004.SZ", "000005.SZ"]
    rows = []
    for i, code in enumerate(codes):
        up_s = code == codes[0]
        rows.append(bar("2024-01-04", code, "11.00" if up_s else "10.10", prev="10.00"))
        up_t = code in limit_up_on_t
        rows.append(bar("2024-01-05", code, "11.11" if up_t else "10.20", prev="10.10"))
    bars = marketinfo(spark, rows)
    scored = spark.createDataFrame([(d("2024-01-04"), c, False, float(5 - i)) for i, c in enumerate(codes)],
                                   "DT date, TRADE_CODE string, IS_ST boolean, pred double")
    cal = calendar(spark, "2024-01-01", "2024-01-07")
    frames = select_baskets(bars, cal, scored, top_n=2, reserve=2)
    return {(r.TRADE_CODE, r.weight) for r in frames.signals.collect()}, frames


def test_limit_up_on_signal_day_and_execution_day_refill_from_reserve(spark):
    got, frames = _basket_case(spark, {"000002.SZ"})
    assert got == {("000003.SZ", 0.5), ("000004.SZ", 0.5)}
    ranks = {r.TRADE_CODE: r.rank for r in frames.candidates.collect()}
    assert ranks == {"000002.SZ": 1, "000003.SZ": 2, "000004.SZ": 3, "000005.SZ": 4}
    reserve = {r.TRADE_CODE: r.from_reserve for r in frames.basket.collect()}
    assert reserve == {"000003.SZ": False, "000004.SZ": True}


def test_short_basket_takes_larger_weights(spark):
    got, _ = _basket_case(spark, {"000002.SZ", "000003.SZ", "000004.SZ"})
    assert got == {("000005.SZ", 1.0)}


def test_null_scores_and_st_stocks_are_not_candidates(spark):
    rows = [bar("2024-01-04", c, "10.10", prev="10.00") for c in ("000001.SZ", "000002.SZ", "300001.SZ")]
    scored = spark.createDataFrame([(d("2024-01-04"), "000001.SZ", True, 1.0),
                                    (d("2024-01-04"), "000002.SZ", False, None),
                                    (d("2024-01-04"), "300001.SZ", False, 2.0)],
                                   "DT date, TRADE_CODE string, IS_ST boolean, pred double")
    sched = cal_ops.weekly_schedule(calendar(spark, "2024-01-01", "2024-01-07"))
    scores = sel.signal_scores(scored, sel.limit_up_flags(marketinfo(spark, rows)), sched)
    assert scores.count() == 0


def test_latest_signal_keeps_newest_date_only(spark):
    sig = spark.createDataFrame([("A", 1.0, 0.1, d("2024-01-04"), d("2024-01-05")),
                                 ("B", 0.5, 0.2, d("2024-01-11"), d("2024-01-12")),
                                 ("C", 0.5, 0.3, d("2024-01-11"), d("2024-01-12"))],
                                "TRADE_CODE string, weight double, pred double, signal_date date, exec_date date")
    assert sorted(r.TRADE_CODE for r in sel.latest_signal(sig).collect()) == ["B", "C"]
