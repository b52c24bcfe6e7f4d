"""Factor laws, rank statistics, models and approximate aggregates against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from rows import bar, d, marketinfo

from panelforge.operators import factors as fx
from panelforge.operators import labels as lb
from panelforge.operators import market as mk
from panelforge.operators import model as md
from panelforge.operators import research as rs
from panelforge.operators.versions import latest_bars


def _walk(spark, days=160, codes=("000001.SZ", "000002.SZ", "600001.SH"), seed=3):
    rnd = random.Random(seed)
    rows = []
    start = dt.date(2024, 1, 1)
    for code in codes:
        price = 10.0
        for i in range(days):
            price = max(1.0, round(price * (1 + rnd.uniform(-0.05, 0.05)), 2))
            day = (start + dt.timedelta(days=i)).isoformat()
            vol = rnd.randint(1000, 5000)
            rows.append(bar(day, code, f"{price:.2f}", volume=vol, high=f"{price * 1.01:.2f}",
                            low=f"{price * 0.99:.2f}", open_=f"{price:.2f}"))
    return rows


def test_factors_never_look_ahead(spark):
    rows = _walk(spark)
    cut = dt.date(2024, 4, 20)
    early = marketinfo(spark, [r for r in rows if r["DT"] <= cut])
    full = marketinfo(spark, rows)
    a = fx.factor_table(fx.traded_bars(latest_bars(early)))
    b = fx.factor_table(fx.traded_bars(latest_bars(full))).where(f"DT <= '{cut}'")
    pa = a.toPandas().sort_values(["TRADE_CODE", "DT"]).reset_index(drop=True)
    pb = b.toPandas().sort_values(["TRADE_CODE", "DT"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(pa, pb, check_exact=False, rtol=1e-12, atol=1e-12)
    assert pa["alpha_118"].notna().sum() > 0 and pa["alpha_098"].notna().sum() > 0


def test_flat_prices_give_zero_variance_and_null_ratios(spark):
    rows = [bar((dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat(), "000001.SZ", "10.00", volume=100)
            for i in range(30)]
    out = fx.factor_table(fx.traded_bars(latest_bars(marketinfo(spark, rows))),
                          ["alpha_021", "alpha_036", "alpha_041", "alpha_061", "alpha_091"]).orderBy("DT").collect()
    last = out[-1]
    assert last.alpha_021 == 0.0 and last.alpha_036 == 0.0
    assert last.alpha_041 is None and last.alpha_061 is None and last.alpha_091 is None


def test_standardize_is_invariant_to_shift_and_scale(spark):
    rnd = random.Random(1)
    data = [(dt.date(2024, 1, 1 + i % 3), f"c{i}", rnd.gauss(0, 1) if i % 7 else None) for i in range(60)]
    df = spark.createDataFrame(data, "DT date, TRADE_CODE string, f double")
    moved = df.withColumn("f", df.f * 3.5 + 10)
    a = {(r.DT, r.TRADE_CODE): r.f for r in rs.standardize(df, ["f"]).collect()}
    b = {(r.DT, r.TRADE_CODE): r.f for r in rs.standardize(moved, ["f"]).collect()}
    assert all(v is not None for v in a.values())
    assert all(abs(a[k] - b[k]) < 1e-9 for k in a)
    assert max(abs(v) for v in a.values()) <= 3.0


def test_spearman_matches_pandas_with_ties(spark):
    rnd = random.Random(5)
    rows = [("g1" if i < 40 else "g2", float(rnd.randint(0, 6)), rnd.random()) for i in range(80)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r.g: r.ic for r in rs.spearman(df, ["g"], "x", "y").collect()}
    pdf = pd.DataFrame(rows, columns=["g", "x", "y"])
    for g, part in pdf.groupby("g"):
        assert got[g] == pytest.approx(part["x"].rank().corr(part["y"].rank()), abs=1e-12)


def test_pairwise_correlation_matches_numpy(spark):
    rnd = random.Random(9)
    rows = []
    for day in (1, 2):
        for i in range(12):
            a = rnd.gauss(0, 1)
            rows.append((dt.date(2024, 1, day), f"c{i}", a, a * 0.5 + rnd.gauss(0, 1), None if i < 10 else 1.0))
    df = spark.createDataFrame(rows, "DT date, TRADE_CODE string, fa double, fb double, fc double")
    got = {(r.factor_a, r.factor_b): (r.dates, r.mean_corr) for r in rs.factor_correlation(df, ["fa", "fb", "fc"]).collect()}
    expected = np.mean([np.corrcoef([r[2] for r in rows if r[0].day == k], [r[3] for r in rows if r[0].day == k])[0, 1]
                        for k in (1, 2)])
    assert got[("fa", "fb")][0] == 2 and got[("fa", "fb")][1] == pytest.approx(expected, abs=1e-12)
    assert ("fa", "fc") not in got


def test_ridge_matches_closed_form_and_recovers_planted_signal(spark):
    rnd = np.random.default_rng(0)
    x = rnd.normal(size=(400, 3))
    y = 2 * x[:, 0] + x[:, 1] + rnd.normal(scale=0.01, size=400)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)],
                               "f1 double, f2 double, f3 double, label double")
    for lam in (0.0001, 0.5):
        m = md.fit_ridge(df, ["f1", "f2", "f3"], lam)
        xm, ym = x.mean(0), y.mean()
        sxx = (x - xm).T @ (x - xm) / len(y)
        sxy = (x - xm).T @ (y - ym) / len(y)
        b = np.linalg.solve(sxx + lam * np.eye(3), sxy)
        assert np.allclose(m.coefficients, b, atol=1e-10)
        assert m.intercept == pytest.approx(ym - xm @ b, abs=1e-10)
    m = md.fit_ridge(df, ["f1", "f2", "f3"], 0.0001)
    assert m.coefficients[0] == pytest.approx(2, abs=0.01) and m.coefficients[1] == pytest.approx(1, abs=0.01)


def test_walk_forward_uses_only_known_labels(spark):
    rnd = np.random.default_rng(1)
    rows, sched = [], []
    base = dt.date(2024, 1, 4)
    for k in range(6):
        s = base + dt.timedelta(days=7 * k)
        sched.append((s, s + dt.timedelta(days=1)))
        for i in range(30):
            f = float(rnd.normal())
            rows.append((s, f"c{i}", s + dt.timedelta(days=8), 3 * f + float(rnd.normal(scale=0.01)), f))
    samples = spark.createDataFrame(rows, "signal_date date, TRADE_CODE string, next_exec_date date, label double, f double")
    scoring = samples.select(samples.signal_date.alias("DT"), "TRADE_CODE", "f")
    schedule = spark.createDataFrame(sched, "signal_date date, exec_date date")
    preds = md.walk_forward(samples, scoring, schedule, ["f"], lam=0.0)
    dates = sorted({r.signal_date for r in preds.collect()})
    # Labels of week k end at signal date k + 1 (plus one day), so week 0 and week 1 have no model yet.
    assert dates == [base + dt.timedelta(days=7 * k) for k in range(2, 6)]
    p = preds.join(scoring.withColumnRenamed("DT", "signal_date"), ["signal_date", "TRADE_CODE"]).toPandas()
    assert np.allclose(p["pred"], 3 * p["f"], atol=0.05)


def test_return_quantiles_are_within_rank_error(spark):
    rnd = random.Random(2)
    rows = [bar("2024-01-02", f"c{i:04d}", f"{10 * (1 + rnd.uniform(-0.1, 0.1)):.2f}", prev="10.00") for i in range(500)]
    got = {r.q: r.value for r in mk.return_quantiles(marketinfo(spark, rows)).collect()}
    values = sorted(float(r["CLOSE"]) / 10.0 - 1 for r in rows)
    n = len(values)
    for q, v in got.items():
        lo = bisect_left(values, v)
        hi = bisect_right(values, v)
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    assert [got[q] for q in sorted(got)] == sorted(got.values())


def bisect_left(a, x):
    return next((i for i, v in enumerate(a) if v >= x - 1e-15), len(a))


def bisect_right(a, x):
    return next((i for i, v in enumerate(a) if v > x + 1e-15), len(a))


def test_winsorize_stays_within_approximate_percentiles(spark):
    rnd = random.Random(4)
    vals = [rnd.gauss(0, 1) for _ in range(300)] + [50.0, -50.0]
    df = spark.createDataFrame([(dt.date(2024, 1, 2), f"c{i}", v) for i, v in enumerate(vals)] +
                               [(dt.date(2024, 1, 2), "null", None)], "DT date, TRADE_CODE string, f double")
    out = {r.TRADE_CODE: r.f for r in rs.winsorize(df, ["f"]).collect()}
    assert out["null"] is None
    s = sorted(vals)
    n = len(s)
    assert s[math.floor(0.0 * n)] <= min(v for v in out.values() if v is not None) <= s[math.ceil(0.02 * n)]
    assert s[math.floor(0.98 * n)] <= max(v for v in out.values() if v is not None) <= s[-1]
    middle = [i for i, v in enumerate(vals) if s[math.ceil(0.02 * n)] < v < s[math.floor(0.98 * n)]]
    assert all(out[f"c{i}"] == vals[i] for i in middle)


def test_factor_turnover_compares_neighbouring_dates(spark):
    """Ranks kept between the first two dates and reversed between the last two; one code comes late."""
    dates = [d("2024-01-04"), d("2024-01-11"), d("2024-01-18")]
    values = {"A": (1.0, 2.0, 9.0), "B": (2.0, 3.0, 5.0), "C": (3.0, 7.0, 1.0), "D": (None, float("nan"), 0.0)}
    rows = spark.createDataFrame([(day, c, "f", v[i]) for c, v in values.items() for i, day in enumerate(dates)],
                                 "DT date, TRADE_CODE string, factor string, value double")
    schedule = spark.createDataFrame([(day,) for day in dates], "signal_date date")
    row, = rs.factor_turnover(rows, schedule).collect()
    assert (row.factor, row.pairs) == ("f", 2) and row.mean_autocorr == pytest.approx(0.0, abs=1e-12)


def test_near_repeats_of_a_stronger_factor_are_pruned(spark):
    rng = random.Random(6)
    rows = []
    for day in range(1, 9):
        for code in range(30):
            label = rng.gauss(0, 1)
            strong, weak = label + rng.gauss(0, 0.5), label + rng.gauss(0, 3)
            rows.append((dt.date(2024, 1, day), f"{code:06d}.SZ", label, strong, -2 * strong + rng.gauss(0, 0.3), weak, 1.0,
                         float("nan") if code % 2 else strong))
    found = {r.factor: r for r in rs.prune_factors(
        spark.createDataFrame(rows, "signal_date date, TRADE_CODE string, label double, a double, b double, c double, d double, e double"),
        list("abcde")).collect()}
    first = min("abe", key=lambda n: found[n].pos)
    assert [n for n in "abcde" if found[n].kept] == sorted([first, "c"])
    assert all(found[n].repeats == first and abs(found[n].corr) > 0.9 for n in "abe" if n != first)
    assert found["b"].ic_ir < 0 < found["a"].ic_ir and found["d"].pos is None and found["d"].ic_ir is None


def test_nan_inputs_count_as_missing(spark):
    """The rows, with one NaN amount and one NaN adjustment factor, are made up."""
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat() for i in range(30)]
    bars = marketinfo(spark, [bar(day, "000001.SZ", 10 + i % 7, volume=1000 + 10 * i) for i, day in enumerate(days)])

    def values(wrong):
        known = bars.selectExpr("* except (AMOUNT, ADJ_FACTOR)", f"if(DT = '{days[5]}', {wrong}, cast(AMOUNT as double)) AMOUNT",
                                f"if(DT = '{days[8]}', {wrong}, ADJ_FACTOR) ADJ_FACTOR")
        return fx.factor_table(fx.traded_bars(known), ["alpha_001", "alpha_051"]).orderBy("DT").collect()

    found = values("double('NaN')")
    assert len(found) == 29 and found == values("cast(null as double)")
    assert found[-1].alpha_051 is not None and not math.isnan(found[-1].alpha_051)


@pytest.mark.parametrize("job", [rs.standardize, rs.winsorize])
def test_cross_sections_read_the_factors_once(spark, job):
    """The factor table is costly, so no step may compute it again to join a date's figures back."""
    rng = np.random.default_rng(8)
    rows = [(dt.date(2024, 1, day), f"c{i}", float(v)) for day in (1, 2, 3) for i, v in enumerate(rng.normal(size=150))]
    out = job(spark.createDataFrame(rows, "DT date, TRADE_CODE string, f double"), ["f"])
    assert out._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    found = {(r.DT, r.TRADE_CODE): r.f for r in out.collect()}
    for day in (1, 2, 3):
        x = np.array([v for when, _, v in rows if when.day == day])
        expected = np.clip((x - x.mean()) / x.std(ddof=1), -3, 3) if job is rs.standardize \
            else np.clip(x, *np.quantile(x, (0.01, 0.99), method="inverted_cdf"))
        assert np.allclose([found[dt.date(2024, 1, day), f"c{i}"] for i in range(150)], expected, atol=1e-12)


def test_models_keep_the_factors_of_signal_dates_only(spark, sf0001):
    from panelforge.plans.research import Research

    r = Research(spark, sf0001)
    kept = {row.DT for row in r.standardized.select("DT").distinct().collect()}
    asked = {row.signal_date for row in r.schedule.collect()}
    traded = {row.DT for row in r.traded.select("DT").distinct().collect()}
    assert kept == asked & traded and len(kept) < len(traded) / 3


def test_samples_carry_their_labels_with_the_factors(spark, sf0001):
    """No job has to join labels to wide rows: the factors of a signal date come with them, computed from all bars before."""
    from panelforge.plans.research import Research

    r = Research(spark, sf0001)
    key = ["signal_date", "exec_date", "TRADE_CODE", "next_exec_date", "label"]
    assert sorted(r.labelled_factors.select(key).collect()) == sorted(r.samples.select(key).collect())
    asked = r.schedule.selectExpr("signal_date as DT")
    some, every = (fx.factor_table(r.traded, ["alpha_001", "alpha_096"], dates=dates) for dates in (asked, None))
    assert sorted(some.dropna().collect()) == sorted(every.join(asked, "DT", "left_semi").dropna().collect())


def test_samples_are_found_where_the_bars_are(spark):
    """A week of one session has the rebalance before as its signal date, and nothing is shuffled but the source bars."""
    open_days = ["2024-01-04", "2024-01-05", "2024-01-08", "2024-01-18", "2024-01-19"]
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=i),) for i in range(28)]
    calendar = spark.createDataFrame([(day, day.isoformat() in open_days) for day, in days], "CAL_DATE date, IS_OPEN boolean")
    closes = {"600001.SH": [10, 11, 12, 13, 15], "600002.SH": [10, 20, 25, 30, None], "600003.SH": [10, None, 10, 10, 10]}
    rows = [bar(day, code, f"{price}.00") for code, prices in closes.items() for day, price in zip(open_days, prices, strict=True) if price]
    found = lb.with_samples(fx.traded_bars(latest_bars(marketinfo(spark, rows))), calendar, dt.date(2024, 1, 19))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(TRADE_CODE") == 1
    assert {(r.TRADE_CODE, str(r.DT), str(r.exec_date), str(r.next_exec_date), round(r.label, 6)) for r in found.where("label is not null").collect()} == {
        ("600001.SH", "2024-01-04", "2024-01-05", "2024-01-08", round(12 / 11 - 1, 6)),
        ("600001.SH", "2024-01-05", "2024-01-08", "2024-01-19", 0.25),
        ("600002.SH", "2024-01-04", "2024-01-05", "2024-01-08", 0.25),
        ("600002.SH", "2024-01-05", "2024-01-08", "2024-01-19", 0.2)}
