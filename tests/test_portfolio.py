"""Holdings, trades, returns and attribution on hand-built baskets and prices."""

from __future__ import annotations

import math

import pytest
from rows import calendar, d

from panelforge.operators import portfolio as pf

SIG = "TRADE_CODE string, weight double, pred double, signal_date date, exec_date date"


@pytest.fixture()
def setup(spark):
    cal = calendar(spark, "2024-01-01", "2024-01-21")
    signals = spark.createDataFrame([
        ("A", 0.5, 1.0, d("2024-01-04"), d("2024-01-05")),
        ("B", 0.5, 0.9, d("2024-01-04"), d("2024-01-05")),
        ("B", 0.5, 1.0, d("2024-01-11"), d("2024-01-12")),
        ("C", 0.5, 0.9, d("2024-01-11"), d("2024-01-12")),
    ], SIG)
    prices = {
        "A": {"2024-01-05": 10.0, "2024-01-08": 11.0, "2024-01-09": 11.0, "2024-01-12": 12.0},
        "B": {"2024-01-05": 10.0, "2024-01-08": 9.6, "2024-01-10": 9.0, "2024-01-12": 9.0, "2024-01-15": 9.9},
        "C": {"2024-01-12": 20.0, "2024-01-15": 22.0},
    }
    traded = spark.createDataFrame([(code, d(day), c) for code, p in prices.items() for day, c in p.items()],
                                   "TRADE_CODE string, DT date, C double")
    return cal, signals, traded


def test_trades_are_weight_changes(spark, setup):
    cal, signals, _ = setup
    got = {(r.exec_date.isoformat(), r.TRADE_CODE, r.side, r.delta_weight)
           for r in pf.rebalance_trades(signals, cal, d("2024-01-05"), d("2024-01-15")).collect()}
    assert got == {("2024-01-05", "A", "buy", 0.5), ("2024-01-05", "B", "buy", 0.5),
                   ("2024-01-12", "A", "sell", -0.5), ("2024-01-12", "C", "buy", 0.5)}


def test_returns_compound_and_carry_prices_over_gaps(spark, setup):
    cal, signals, traded = setup
    ret = {r.DT.isoformat(): (r.ret, r.nav) for r in
           pf.portfolio_returns(signals, traded, cal, d("2024-01-05"), d("2024-01-15")).collect()}
    assert ret["2024-01-05"] == (0.0, 1.0)
    assert ret["2024-01-08"][1] == pytest.approx(0.5 * 1.1 + 0.5 * 0.96)
    assert ret["2024-01-08"][0] == pytest.approx(0.03)
    # B has no bar on 01-09: its last close carries over.
    assert ret["2024-01-09"][1] == pytest.approx(0.5 * 1.1 + 0.5 * 0.96)
    nav_t2 = 0.5 * 1.2 + 0.5 * 0.9
    assert ret["2024-01-12"][1] == pytest.approx(nav_t2)
    assert ret["2024-01-15"][1] == pytest.approx(nav_t2 * (0.5 * 1.1 + 0.5 * 1.1))
    assert set(ret) == {"2024-01-05", "2024-01-08", "2024-01-09", "2024-01-10", "2024-01-11", "2024-01-12",
                        "2024-01-15"}


def test_contributions_add_up_to_period_return(spark, setup):
    cal, signals, traded = setup
    attrib = pf.stock_attribution(signals, traded, cal, d("2024-01-05"), d("2024-01-15")).collect()
    first = {r.TRADE_CODE: r.contribution for r in attrib if r.exec_date == d("2024-01-05")}
    assert first["A"] == pytest.approx(0.1) and first["B"] == pytest.approx(-0.05)
    ret = {r.DT: r.nav for r in pf.portfolio_returns(signals, traded, cal, d("2024-01-05"), d("2024-01-15")).collect()}
    assert sum(first.values()) == pytest.approx(ret[d("2024-01-12")] - 1)


def test_holdings_follow_latest_rebalance(spark, setup):
    cal, signals, _ = setup
    rows = pf.holdings(signals, cal, d("2024-01-05"), d("2024-01-15")).collect()
    on = {(r.DT.isoformat(), r.TRADE_CODE) for r in rows}
    assert ("2024-01-11", "A") in on and ("2024-01-12", "A") not in on and ("2024-01-12", "C") in on
    assert len(rows) == 2 * 7


def test_summary_drawdowns_and_rolling(spark):
    navs = [1.0, 1.1, 0.99, 1.045, 1.2, 1.08]
    rows = []
    for i, nav in enumerate(navs):
        prev = navs[i - 1] if i else nav
        rows.append((d(f"2024-01-{i + 1:02d}"), 0.0 if i == 0 else nav / prev - 1, nav))
    returns = spark.createDataFrame(rows, "DT date, ret double, nav double")
    s = pf.performance_summary(returns).first()
    rets = [r[1] for r in rows[1:]]
    mean = sum(rets) / len(rets)
    sd = math.sqrt(sum((x - mean) ** 2 for x in rets) / (len(rets) - 1))
    assert s.sessions == 5 and s.total_return == pytest.approx(0.08)
    assert s.annual_vol == pytest.approx(sd * math.sqrt(252))
    assert s.sharpe == pytest.approx(mean * 252 / (sd * math.sqrt(252)))
    assert s.max_drawdown == pytest.approx(0.99 / 1.1 - 1)
    dd = sorted((r.peak_dt.day, r.trough_dt.day, r.recovery_dt.day if r.recovery_dt else None, r.depth)
                for r in pf.drawdown_periods(returns).collect())
    assert [x[:3] for x in dd] == [(2, 3, 5), (5, 6, None)]
    assert dd[0][3] == pytest.approx(0.99 / 1.1 - 1)
    roll = pf.rolling_performance(returns, window=3).collect()
    assert len(roll) == 3
