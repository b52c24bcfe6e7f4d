"""Choosing, scoring and judging models, against direct computations on small random samples."""

from __future__ import annotations

import datetime as dt
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler

from panelforge.operators import feed as fd
from panelforge.operators import model as md

FEATURES = ["a", "b", "c"]


def samples(seed: int, dates: int, stocks: int = 25) -> pd.DataFrame:
    """Made-up samples: ``a`` drives the label, ``b`` nearly repeats it, ``c`` is noise."""
    rng = np.random.default_rng(seed)
    n = dates * stocks
    a = rng.normal(size=n)
    table = pd.DataFrame({"a": a, "b": a + 0.1 * rng.normal(size=n), "c": rng.normal(size=n)})
    table["label"] = 0.5 * a + rng.normal(size=n)
    table["signal_date"] = [dt.date(2024, 1, 5) + dt.timedelta(7 * (i // stocks)) for i in range(n)]
    table["TRADE_CODE"] = [f"{600000 + i % stocks}.SH" for i in range(n)]
    return table


def direct_ridge(train: pd.DataFrame, lam: float) -> np.ndarray:
    x, y = train[FEATURES].to_numpy(), train["label"].to_numpy()
    centred = x - x.mean(0)
    b = np.linalg.solve(centred.T @ centred / len(x) + lam * np.eye(len(FEATURES)), centred.T @ (y - y.mean()) / len(x))
    return np.append(y.mean() - x.mean(0) @ b, b)


def test_the_penalty_with_the_best_validation_correlation_is_chosen(spark):
    train, valid = samples(1, 3), samples(2, 6)
    grid = [0.0, 0.1, 3.0, 1000.0]
    expected = {}
    for lam in grid:
        b0, *b = direct_ridge(train, lam)
        scored = valid.assign(pred=b0 + valid[FEATURES].to_numpy() @ np.array(b))
        expected[lam] = np.mean([day["pred"].rank().corr(day["label"].rank()) for _, day in scored.groupby("signal_date")])
    table, chosen = md.tune_ridge(spark.createDataFrame(train), spark.createDataFrame(valid), FEATURES, grid)
    found = {r["lambda"]: r for r in table.collect()}
    assert {lam: r.mean_ic for lam, r in found.items()} == pytest.approx(expected, abs=1e-9)
    assert all(r.dates == 6 for r in found.values())
    best = max(grid, key=lambda lam: (round(expected[lam], 12), lam))
    assert chosen.lam == best and [lam for lam, r in found.items() if r.chosen] == [best]
    assert [chosen.intercept, *chosen.coefficients] == pytest.approx(direct_ridge(train, best).tolist(), abs=1e-9)
    preds = spark.createDataFrame(valid).select("a", "b", "c", chosen.predict().alias("pred")).toPandas()
    assert preds["pred"].tolist() == pytest.approx((chosen.intercept + preds[FEATURES].to_numpy() @ np.array(chosen.coefficients)).tolist())


def test_equal_penalties_fall_to_the_larger(spark):
    """With one feature, no penalty changes the order of the predictions."""
    table, chosen = md.tune_ridge(spark.createDataFrame(samples(1, 2)), spark.createDataFrame(samples(2, 2)), ["a"], [0.1, 10.0, 1.0])
    assert chosen.lam == 10.0 and len({round(r.mean_ic, 12) for r in table.collect()}) == 1


def test_evaluation_by_hand(spark):
    """Twelve stocks: the top decile is two of them, ties in prediction go to the lesser code."""
    labels = [0.5, 0.1, 0.3, -0.2, 0.0, 0.2, 0.4, -0.1, -0.3, 0.6, -0.4, -0.5]
    preds = [9.0, 8.0, 8.0, 7.0, 6.0, 5.0, 4.0, 3.0, 2.0, 1.0, 0.0, -1.0]
    day, small = dt.date(2024, 1, 5), dt.date(2024, 1, 12)
    rows = [(day, f"{600000 + i}.SH", p, x) for i, (p, x) in enumerate(zip(preds, labels, strict=True))]
    rows += [(small, f"{600000 + i}.SH", 1.0 * i, 0.1) for i in range(9)]
    row, = md.evaluate(spark.createDataFrame(rows, "signal_date date, TRADE_CODE string, pred double, label double")).collect()
    assert (row.signal_date, row.n) == (day, 12)
    assert row.top_label == pytest.approx((0.5 + 0.1) / 2) and row.all_label == pytest.approx(sum(labels) / 12)
    assert row.ic == pytest.approx(pd.Series(preds).rank().corr(pd.Series(labels).rank()))


def test_boosted_trees_learn_a_step_that_no_line_fits(spark):
    train = samples(3, 8)
    train["label"] = np.where(train["c"].abs() > 1, 1.0, 0.0)
    rows = spark.createDataFrame(train)
    model, importances = md.fit_gbt(rows, FEATURES, max_iter=5)
    found = {r.feature: r.importance for r in importances.collect()}
    assert set(found) == set(FEATURES) and max(found, key=found.get) == "c" and sum(found.values()) == pytest.approx(1)
    scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(rows)).toPandas()
    assert (scored["prediction"] - scored["label"]).abs().mean() < 0.05


def test_distinct_codes_are_within_their_error(spark):
    rng = random.Random(9)
    rows = [(dt.datetime(2024, 1, 2 + i % 2, 10), rng.choice(["{}.SH", "{}.sh "]).format(600000 + rng.randrange(900 if i % 2 else 40))) for i in range(6000)]
    found = {r.day: r for r in fd.distinct_codes_per_day(spark.createDataFrame(rows, "COMMIT_TS timestamp, TRADE_CODE string")).collect()}
    for day in (dt.date(2024, 1, 2), dt.date(2024, 1, 3)):
        exact = len({code.strip().upper() for at, code in rows if at.date() == day})
        assert found[day].messages == 3000 and found[day].codes == pytest.approx(exact, rel=0.04)


def test_samples_are_summed_before_they_are_shuffled(spark):
    """However many stocks a date has, each task passes on one array for it; dates may lie in several tasks."""
    table = samples(4, 5)
    sums = md.sums_by_date(spark.createDataFrame(table).repartition(3), FEATURES, known="signal_date")
    assert re.search("FlatMapGroupsInArrow.*Exchange.*MapInArrow", sums._jdf.queryExecution().executedPlan().toString(), re.DOTALL)
    found = {r.known: np.array(r.sums) for r in sums.collect()}
    assert len(found) == 5
    for date, rows in table.groupby("signal_date"):
        x, y = np.column_stack([np.ones(len(rows)), rows[FEATURES]]), rows["label"]
        assert np.allclose(found[date], np.concatenate([(x.T @ x)[np.triu_indices(4)], x.T @ y]))
