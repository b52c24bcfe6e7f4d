"""The weekly retuned model against direct refits, and without a look ahead."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelforge.operators import model as md
from panelforge.plans import strategy
from panelforge.sources import tables

GRID = (0.001, 0.1, 10.0)


def _ridge(x, y, lam):
    mean_x, mean_y = x.mean(0), y.mean()
    b = np.linalg.solve((x - mean_x).T @ (x - mean_x) / len(y) + lam * np.eye(x.shape[1]), (x - mean_x).T @ (y - mean_y) / len(y))
    return lambda z: mean_y + (z - mean_x) @ b


@pytest.fixture(scope="module")
def samples() -> pd.DataFrame:
    """Random samples of 14 weeks. What works changes with time, one week has constant labels, and some stocks are alike."""
    rng, rows = np.random.default_rng(7), []
    for week in range(14):
        day = dt.date(2024, 1, 4) + dt.timedelta(days=7 * week)
        for code in range(12):
            f, g = rng.normal(size=2) * (code > 2)
            label = 0.0 if week == 9 else f * (week % 5 - 1) + 0.1 * g + rng.normal()
            rows.append((day, day + dt.timedelta(days=8), f"c{code}", float(f), float(g), float(label)))
    return pd.DataFrame(rows, columns=["signal_date", "next_exec_date", "TRADE_CODE", "f", "g", "label"])


def test_penalties_equal_direct_refits(spark, samples):
    expected = {}
    for asked in sorted(set(samples.signal_date)):
        known = samples[samples.next_exec_date <= asked]
        days = sorted(set(known.signal_date))
        end = days[max(1, 3 * len(days) // 4) - 1] if days else None
        train, means = known[known.next_exec_date <= end] if days else known, {}
        for lam in GRID if len(train) else ():
            predict = _ridge(train[["f", "g"]].to_numpy(), train.label.to_numpy(), lam)
            valid = known[known.signal_date > end]
            valid = valid.assign(pred=np.round(predict(valid[["f", "g"]].to_numpy()), 12))
            ics = [day.pred.rank().corr(day.label.rank()) for _, day in valid.groupby("signal_date") if day.label.nunique() > 1]
            if ics:
                means[lam] = np.mean(ics)
        if means:
            expected[asked] = max(lam for lam, ic in means.items() if ic >= max(means.values()) - 1e-9), max(means.values())
    table = spark.createDataFrame(samples)
    found = md.retuned_penalties(table, md.sums_by_date(table, ["f", "g"]), table.select("signal_date"), ["f", "g"], GRID).collect()
    assert {r.signal_date: r["lambda"] for r in found} == {day: lam for day, (lam, _) in expected.items()}
    assert [r.mean_ic for r in sorted(found)] == pytest.approx([ic for _, (_, ic) in sorted(expected.items())], abs=1e-8)
    assert len({r["lambda"] for r in found}) > 1


def test_models_are_those_of_all_known_samples(spark, samples):
    asked = dt.date(2024, 2, 20)
    known = samples[samples.next_exec_date <= asked]
    table = spark.createDataFrame(samples)
    days = spark.createDataFrame([(asked,), (dt.date(2024, 1, 5),), (asked,)], "as_of date")
    found = md.models_known_by(md.sums_by_date(table, ["f", "g"]), days, ["f", "g"], GRID).collect()
    assert [(r.as_of, r["lambda"]) for r in found] == [(asked, lam) for lam in GRID]
    for r in found:
        predict = _ridge(known[["f", "g"]].to_numpy(), known.label.to_numpy(), r["lambda"])
        assert r.coef[0] + np.eye(2) @ r.coef[1:] == pytest.approx(predict(np.eye(2)))


def test_later_bars_change_no_earlier_row(spark, sf0001, tmp_path):
    changed, day = str(tmp_path / "changed"), dt.date(2025, 10, 15)
    later = F.when(F.col("DT") > F.lit(day), (F.col("CLOSE") * F.lit(0.9) + F.pmod(F.hash("TRADE_CODE", "DT"), F.lit(3))).cast("decimal(12,2)")).otherwise(F.col("CLOSE"))
    tables.marketinfo(spark, sf0001).withColumn("CLOSE", later).write.parquet(tables.table_path(changed, "marketinfo"))
    for name in ("trade_calendar", "stock_pool"):
        tables.read_table(spark, sf0001, name).write.parquet(tables.table_path(changed, name))
    basket = tmp_path / "basket.csv"
    rows = [{r.DT: (r.ret, r.nav) for r in strategy.model_basket_backtest(spark, folder, basket_file=str(basket)).collect()} for folder in (sf0001, changed)]
    before = [d for d in rows[0] if d <= day]
    assert len(before) > 20 and len(rows[0]) > len(before)
    assert [rows[0][d] for d in before] == [pytest.approx(rows[1][d]) for d in before]
    assert any(rows[0][d] != rows[1][d] for d in rows[0] if d > day)
    assert basket.read_text().startswith("TRADE_CODE,weight,pred,signal_date,exec_date\n")
