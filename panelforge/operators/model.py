"""Cross-sectional models: ridge regression and gradient-boosted trees with Spark MLlib, penalty
tuning by rank correlation, scoring, out-of-sample evaluation and walk-forward refits.

The ridge objective is ``mean((y - b0 - x.b)^2) + lambda * |b|^2`` with an unpenalised
intercept. MLlib's normal-equation solver works on a label scaled by its standard deviation and
divides the penalty by it, so ``regParam = lambda * sd(y)`` gives exactly that objective. The
fit is one distributed pass that aggregates the feature Gram matrix; only the 121 coefficients
come back to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators.research import spearman

LAMBDA_GRID = (0.001, 0.01, 0.1, 1.0, 10.0)


@dataclass
class Ridge:
    lam: float
    intercept: float
    coefficients: list[float]
    features: list[str]

    def predict(self) -> Column:
        """The prediction as a native expression, summed as a balanced tree so the generated code
        stays shallow (a chain of 120 additions nests too deeply to compile)."""
        terms = [F.lit(float(self.intercept))] + [F.lit(float(c)) * F.col(n)
                                                   for n, c in zip(self.features, self.coefficients) if c != 0.0]
        while len(terms) > 1:
            terms = [terms[i] + terms[i + 1] if i + 1 < len(terms) else terms[i] for i in range(0, len(terms), 2)]
        return terms[0]

    def table(self, spark) -> DataFrame:
        rows = [("intercept", float(self.intercept))] + [(f, float(c)) for f, c in zip(self.features, self.coefficients)]
        return spark.createDataFrame(rows, "feature string, coefficient double")


def fit_ridge(rows: DataFrame, features: Sequence[str], lam: float, label: str = "label") -> Ridge:
    features = list(features)
    stats = rows.agg(F.count(label).alias("n"), F.avg(label).alias("m"), F.stddev_pop(label).alias("s")).first()
    if not stats["n"]:
        return Ridge(lam, 0.0, [0.0] * len(features), features)
    sd = float(stats["s"] or 0.0)
    if sd == 0.0:
        return Ridge(lam, float(stats["m"]), [0.0] * len(features), features)
    data = VectorAssembler(inputCols=features, outputCol="_features").transform(rows.where(F.col(label).isNotNull()))
    lr = LinearRegression(featuresCol="_features", labelCol=label, regParam=lam * sd, elasticNetParam=0.0,
                          standardization=False, fitIntercept=True, solver="normal", maxIter=200, tol=1e-12)
    model = lr.fit(data)
    return Ridge(lam, float(model.intercept), [float(c) for c in model.coefficients.toArray()], features)


def rank_ic(scored: DataFrame, pred: str = "pred", label: str = "label", min_n: int = 3) -> DataFrame:
    """Per signal date: Spearman correlation of prediction and label."""
    return spearman(scored, ["signal_date"], pred, label, min_n)


def _solve_from_sums(sums: np.ndarray, p: int, lam: float) -> np.ndarray:
    """Ridge intercept and coefficients from the sums of :func:`sums_by_date` (exact closed form)."""
    pairs = len(sums) - p - 1
    xx, xy = np.zeros((p + 1, p + 1)), sums[pairs:]
    xx[np.triu_indices(p + 1)] = sums[:pairs]
    n = xx[0, 0]
    mean_x, mean_y = xx[0, 1:] / n, xy[0] / n
    sxx = (np.triu(xx) + np.triu(xx, 1).T)[1:, 1:] / n - np.outer(mean_x, mean_x)
    sxy = xy[1:] / n - mean_x * mean_y
    b = np.linalg.solve(sxx + lam * np.eye(p), sxy) if lam > 0 else np.linalg.lstsq(sxx, sxy, rcond=None)[0]
    return np.append(mean_y - mean_x @ b, b)


def sums_by_date(samples: DataFrame, features: Sequence[str], known: str = "next_exec_date") -> DataFrame:
    """``known, sums``: per date on which labels became known, all that a ridge fit needs of its samples.

    That is the upper triangle of the Gram matrix of [1, x], and x'y, as one array. Each task adds up
    its own samples of a date first, so that what moves is an array for each date and not the samples.
    """
    features = list(features)
    half = np.triu_indices(len(features) + 1)

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            dates, at = np.unique(batch.column("known").cast(pa.int32()).to_numpy(), return_inverse=True)
            x = np.column_stack([np.ones(len(batch)), *[batch.column(f).to_numpy(zero_copy_only=False) for f in features]])
            y = batch.column("label").to_numpy()
            for k, date in enumerate(dates.tolist()):
                mine = x[at == k]
                totals[date] = totals.get(date, 0.0) + np.concatenate([(mine.T @ mine)[half], mine.T @ y[at == k]])
        for date, sums in totals.items():
            yield pa.RecordBatch.from_pydict({"known": pa.array([date], pa.int32()).cast(pa.date32()), "sums": [sums]})

    def of_date(parts: pa.Table) -> pa.Table:
        sums = np.sum([part.values.to_numpy() for part in parts.column("sums")], axis=0)
        return pa.table({"known": parts.column("known").slice(0, 1), "sums": [sums]})

    rows = samples.where(F.col("label").isNotNull()).select(F.col(known).alias("known"), F.col("label").cast("double").alias("label"), *[F.col(f).cast("double").alias(f) for f in features])
    schema = "known date, sums array<double>"
    return rows.mapInArrow(of_task, schema).groupBy("known").applyInArrow(of_date, schema)


def models_known_by(sums: DataFrame, asked: DataFrame, features: Sequence[str], grid: Sequence[float]) -> DataFrame:
    """``as_of, lambda, samples, coef``: for each date in ``asked(as_of)`` and penalty, the ridge fitted on all samples known by then.

    The sums, one row per date however many stocks there are, are added up in order of dates by one
    task that holds a single total. A date before any sample is known has no model.
    """
    p, grid = len(features), list(grid)
    events = sums.select(F.col("known").alias("as_of"), "sums").unionByName(
        asked.select("as_of", F.lit(None).cast("array<double>").alias("sums")).distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            found = []
            for date, sums_then in zip(batch.column("as_of"), batch.column("sums"), strict=True):
                if sums_then.is_valid:
                    total = total + sums_then.values.to_numpy()
                elif np.ndim(total):
                    found += [(date.as_py(), lam, int(total[0]), _solve_from_sums(total, p, lam)) for lam in grid]
            if found:
                dates, lams, samples, coefs = zip(*found, strict=True)
                yield pa.RecordBatch.from_pydict({"as_of": pa.array(dates, pa.date32()), "lambda": lams, "samples": samples, "coef": list(coefs)})

    # A date's own samples come before the question that is asked on it.
    ordered = events.repartition(1).sortWithinPartitions("as_of", F.col("sums").isNull())
    return ordered.mapInArrow(run, "as_of date, lambda double, samples long, coef array<double>")


def tune_ridge(train: DataFrame, valid: DataFrame, features: Sequence[str], grid=LAMBDA_GRID):
    """Fit every penalty on ``train`` and rank them by mean per-date rank IC on ``valid``.

    The training rows are summed once and every penalty is solved from these sums. Returns the
    result table and the chosen model (greatest mean IC, ties to the larger lambda).
    """
    spark = train.sparkSession
    features = list(features)
    sums = sums_by_date(train, features, known="signal_date")
    end = sums.agg(F.max("known").alias("as_of")).where("as_of is not null")
    coefs = {r["lambda"]: r["coef"] for r in models_known_by(sums, end, features, grid).collect()}
    nothing = [0.0] * (len(features) + 1)
    models = [Ridge(lam, b0, b, features) for lam in grid for b0, *b in [coefs.get(lam, nothing)]]
    scored = None
    for m in models:
        part = valid.select("signal_date", "label", m.predict().alias("pred")).withColumn("lambda", F.lit(m.lam))
        scored = part if scored is None else scored.unionByName(part)
    ic = spearman(scored, ["lambda", "signal_date"], "pred", "label", 3)
    per = {r["lambda"]: (r["mean_ic"], r["dates"]) for r in
           ic.groupBy("lambda").agg(F.avg("ic").alias("mean_ic"), F.count(F.lit(1)).alias("dates")).collect()}
    results = [(m.lam, per.get(m.lam, (None, 0))[0], int(per.get(m.lam, (None, 0))[1])) for m in models]
    best = max(results, key=lambda r: (r[1] if r[1] is not None else -math.inf, r[0]))
    table = spark.createDataFrame([(lam, mic, d, lam == best[0]) for lam, mic, d in results],
                                  "lambda double, mean_ic double, dates bigint, chosen boolean")
    chosen = next(m for m in models if m.lam == best[0])
    return table, chosen


def evaluate(scored: DataFrame, min_n: int = 10) -> DataFrame:
    """Per signal date: rows, rank IC, mean label of the top decile by prediction and of all."""
    part = Window.partitionBy("signal_date")
    ranked = scored.select("signal_date", "TRADE_CODE", "pred", "label",
                           F.row_number().over(part.orderBy(F.col("pred").desc(), F.col("TRADE_CODE").asc())).alias("_k"),
                           F.count(F.lit(1)).over(part).alias("_n")) \
        .where(F.col("_n") >= min_n)
    top = F.col("_k") <= F.ceil(F.col("_n") / 10.0)
    agg = ranked.groupBy("signal_date").agg(F.count(F.lit(1)).alias("n"),
                                            F.avg(F.when(top, F.col("label"))).alias("top_label"),
                                            F.avg("label").alias("all_label"))
    ic = rank_ic(scored, min_n=min_n).select("signal_date", "ic")
    return agg.join(ic, "signal_date", "left").select("signal_date", "n", "ic", "top_label", "all_label")


def fit_gbt(rows: DataFrame, features: Sequence[str], label: str = "label", max_iter: int = 30,
            max_depth: int = 3, seed: int = 7):
    """Gradient-boosted trees on the same features; returns the model and a feature-importance table."""
    data = VectorAssembler(inputCols=list(features), outputCol="_features").transform(rows)
    gbt = GBTRegressor(featuresCol="_features", labelCol=label, maxIter=max_iter, maxDepth=max_depth, seed=seed)
    model = gbt.fit(data)
    imp = model.featureImportances.toArray()
    table = rows.sparkSession.createDataFrame([(f, float(v)) for f, v in zip(features, imp)],
                                              "feature string, importance double")
    return model, table


# ---------------------------------------------------------------------------------------------
# Walk-forward refits from per-date sums.

def walk_forward(samples_std: DataFrame, scoring_std: DataFrame, schedule: DataFrame, features: Sequence[str],
                 lam: float = 0.1) -> DataFrame:
    """Score every signal date with a ridge fitted on all samples whose label was known by then."""
    return walk_forward_grid(samples_std, scoring_std, schedule, features, [lam]).drop("lambda")


def walk_forward_grid(samples_std: DataFrame, scoring_std: DataFrame, schedule: DataFrame,
                      features: Sequence[str], grid: Sequence[float] = LAMBDA_GRID) -> DataFrame:
    """Walk-forward scores for every penalty: ``signal_date, TRADE_CODE, lambda, pred``.

    Only each date's sums and the coefficients move, never the samples.
    """
    asked = schedule.select(F.col("signal_date").alias("as_of"))
    return score(scoring_std, models_known_by(sums_by_date(samples_std, features), asked, features, grid), features)


def score(scoring_std: DataFrame, models: DataFrame, features: Sequence[str]) -> DataFrame:
    """``signal_date, TRADE_CODE, lambda, pred``: each date's stocks scored by the models as of that date."""
    x = F.array(F.lit(1.0), *[F.col(f) for f in features])
    dot = F.aggregate(F.zip_with("coef", x, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    # A few models for each week, however many stocks there are.
    return scoring_std.join(F.broadcast(models), scoring_std.DT == models.as_of) \
        .select(F.col("as_of").alias("signal_date"), "TRADE_CODE", "lambda", dot.alias("pred"))


def retuned_penalties(samples_std: DataFrame, sums: DataFrame, schedule: DataFrame, features: Sequence[str],
                      grid: Sequence[float] = LAMBDA_GRID, train_share: str = "0.75") -> DataFrame:
    """``signal_date, lambda, mean_ic``: for each signal date the best penalty on the samples known by then.

    Of the dates of known samples the first ``train_share`` are for training, as far as their labels
    were known by the last of them, and the rest for validation. The penalty with the greatest mean
    rank correlation on the validation dates wins, and the largest one of those within 1e-9. Dates
    on which no penalty can be judged are left out. ``sums`` are those of the samples.

    Models are fitted once for each end of training and judge each later date inside the task that
    holds it. What passes the driver is one row per week, and the models' coefficients.
    """
    features, grid = list(features), list(grid)
    spark = samples_std.sparkSession
    dates = sorted(map(tuple, samples_std.select("signal_date", "next_exec_date").distinct().collect()))
    plans = []
    for asked, in schedule.select("signal_date").distinct().collect():
        known = [day for day, end in dates if end <= asked]
        if known:
            plans.append((asked, known[max(1, math.floor(Fraction(train_share) * len(known))) - 1]))
    plan = spark.createDataFrame(plans, "asked date, train_end date")
    fitted = models_known_by(sums, plan.select(F.col("train_end").alias("as_of")), features, grid).collect()
    last = {end: max(asked for asked, e in plans if e == end) for _, end in plans}
    models = [(r.as_of, last[r.as_of], r["lambda"], np.array(r.coef)) for r in sorted(fitted)]

    def judge(pdf: pd.DataFrame) -> pd.DataFrame:
        day, known = pdf["signal_date"].iloc[0], pdf["next_exec_date"].max()
        judged = [m for m in models if m[0] < day and known <= m[1]] if len(pdf) >= 3 else []
        if not judged:
            return pd.DataFrame()
        # Equal stocks must tie, whatever order a matrix product adds in, so each distinct one is scored once.
        x, which = np.unique(pdf[features].to_numpy(dtype="float64"), axis=0, return_inverse=True)
        coefs = np.column_stack([m[3] for m in judged])
        preds = pd.DataFrame((coefs[0] + x @ coefs[1:])[which.ravel()])
        ranks = preds.rank().to_numpy() - (len(pdf) + 1) / 2
        label = pdf["label"].rank().to_numpy() - (len(pdf) + 1) / 2
        spread = np.sqrt((ranks**2).sum(axis=0) * (label @ label))
        ic = np.divide(label @ ranks, spread, out=np.full(len(judged), np.nan), where=spread > 0)
        return pd.DataFrame({"train_end": [m[0] for m in judged], "lambda": [m[2] for m in judged], "known": known, "ic": ic}).dropna()

    ics = samples_std.select("signal_date", "next_exec_date", "label", *features).groupBy("signal_date") \
        .applyInPandas(judge, "train_end date, lambda double, known date, ic double")
    means = ics.join(plan, "train_end").where("known <= asked").groupBy("asked", "lambda").agg(F.avg("ic").alias("mean_ic"))
    best = F.max("mean_ic").over(Window.partitionBy("asked"))
    return means.withColumn("best", best).where("mean_ic >= best - 1e-9").groupBy(F.col("asked").alias("signal_date")) \
        .agg(F.max(F.struct("lambda", "mean_ic")).alias("_b")).select("signal_date", "_b.lambda", "_b.mean_ic")


def penalties_known_by_date(scores: DataFrame, samples: DataFrame, default: float = 0.1) -> DataFrame:
    """``signal_date, lambda, mean_ic``: for each signal date the penalty that had worked best by then.

    ``scores`` are walk-forward scores of several penalties. Their rank correlation with the labels
    of ``samples`` counts from the date on which these labels were known, so later labels never
    change an earlier choice. Ties go to the larger penalty; before any label is known it is
    ``default``. All tables here have one row per date and penalty.
    """
    labelled = scores.join(samples.select("signal_date", "TRADE_CODE", "label"), ["signal_date", "TRADE_CODE"])
    known = samples.groupBy("signal_date").agg(F.max("next_exec_date").alias("D"))
    found = spearman(labelled, ["signal_date", "lambda"], "pred", "label", 3).join(known, "signal_date") \
        .select("D", "lambda", "ic", F.lit(None).cast("date").alias("signal_date"))
    asked = scores.select("signal_date", "lambda").distinct() \
        .select(F.col("signal_date").alias("D"), "lambda", F.lit(None).cast("double").alias("ic"), "signal_date")
    so_far = Window.partitionBy("lambda").orderBy("D").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    means = found.unionByName(asked).withColumn("mean_ic", F.avg("ic").over(so_far)).where("signal_date is not null")
    best = F.max(F.when(F.col("mean_ic").isNotNull(), F.struct("mean_ic", "lambda")))
    return means.groupBy("signal_date").agg(best.alias("best")).select(
        "signal_date", F.coalesce("best.lambda", F.lit(default)).alias("lambda"), "best.mean_ic")
