"""Cross-sectional factor research: normalisation, coverage, information coefficients.

What compares the stocks of a date is computed on the wide factor table, one cross-section in a task:
its factors are dealt out once, as one array for each stock, and not as a row for each factor.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.functions.stats import average_rank, nullable

CLIP = 3.0


def _by_date(wide: DataFrame, names: Sequence[str], keep: Sequence[str], found: Callable[[pa.Table, np.ndarray], pa.Table], schema: T.StructType | str) -> DataFrame:
    """What ``found`` makes of each date's rows: the ``keep`` columns, and a matrix of the factors with NaN where missing.

    A date's cross-section is as long as the list of stocks at most. The factors travel as one array, as
    a column of each for every date costs far more than its values.
    """

    def on_date(day: pa.Table) -> pa.Table:
        flat = pa.concat_arrays([part.flatten() for part in day.column("_values").chunks])
        with np.errstate(all="ignore"):
            return found(day.drop_columns(["_values"]), flat.to_numpy(zero_copy_only=False).reshape(-1, len(names)))

    rows = wide.select(*keep, F.array(*[F.col(n).cast("double") for n in names]).alias("_values"))
    return rows.groupBy(keep[0]).applyInArrow(on_date, schema)


def _across_stocks(wide: DataFrame, names: Sequence[str], change: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Each date's factor values, a row for each stock and NaN where missing, replaced by what ``change`` makes of them."""
    keep, names = ["DT", *(c for c in wide.columns if c not in names and c != "DT")], list(names)

    def on_date(day: pa.Table, x: np.ndarray) -> pa.Table:
        starts = np.arange(0, x.size + 1, len(names), dtype="int32")
        return day.append_column("_values", pa.ListArray.from_arrays(starts, nullable(change(x).ravel())))

    changed = _by_date(wide, names, keep, on_date, T.StructType([wide.schema[c] for c in keep] + [T.StructField("_values", T.ArrayType(T.DoubleType()))]))
    return changed.select(*keep, *[F.col("_values")[k].alias(n) for k, n in enumerate(names)])


def standardize(wide: DataFrame, names: Sequence[str], clip: float = CLIP) -> DataFrame:
    """Per date z-scores of each factor, clipped to [-clip, clip]; 0 where undefined, never null."""

    def scores(x: np.ndarray) -> np.ndarray:
        n = (~np.isnan(x)).sum(axis=0)
        apart = x - np.nansum(x, axis=0) / n
        deviation = np.sqrt(np.nansum(apart * apart, axis=0) / (n - 1))
        differ = np.fmax.reduce(x, axis=0) > np.fmin.reduce(x, axis=0)
        return np.where(differ & ~np.isnan(x), np.clip(apart / deviation, -clip, clip), 0.0)

    return _across_stocks(wide, names, scores)


def winsorize(wide: DataFrame, names: Sequence[str], low: float = 0.01, high: float = 0.99) -> DataFrame:
    """Clip each factor per date to its ``low`` and ``high`` quantiles, both values of that date; nulls stay null."""

    def clipped(x: np.ndarray) -> np.ndarray:
        in_order, n = np.sort(x, axis=0), (~np.isnan(x)).sum(axis=0)
        least, greatest = (np.take_along_axis(in_order, np.maximum(np.ceil(q * n).astype(int) - 1, 0)[None], axis=0) for q in (low, high))
        return np.clip(x, least, greatest)

    return _across_stocks(wide, names, clipped)


def coverage(wide: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per date and factor: rows on the date and rows with a value (NaN counts as a value)."""
    per = wide.groupBy("DT").agg(F.count(F.lit(1)).alias("rows"),
                                 *[F.count(n).alias(n) for n in names])
    return per.unpivot(["DT", "rows"], list(names), "factor", "filled") \
        .select("DT", "factor", "rows", "filled")


def rank_pearson(rx: str, ry: str):
    """Pearson correlation of two rank columns from exact sums.

    Average ranks are multiples of one half, so the sums and the numerator
    ``n * sum(xy) - sum(x) * sum(y)`` are exact in doubles for any realistic cross-section: a
    correlation that is zero in theory comes out exactly zero, and its sign is reliable.
    """
    n = F.count(F.lit(1)).cast("double")
    sx, sy = F.sum(rx), F.sum(ry)
    num = n * F.sum(F.col(rx) * F.col(ry)) - sx * sy
    vx = n * F.sum(F.col(rx) * F.col(rx)) - sx * sx
    vy = n * F.sum(F.col(ry) * F.col(ry)) - sy * sy
    return F.when((vx > 0) & (vy > 0), num / F.sqrt(vx * vy))


def spearman(pairs: DataFrame, group: Sequence[str], x: str, y: str, min_n: int = 3) -> DataFrame:
    """Per group: ``n`` and Spearman correlation of ``x`` and ``y`` with average ranks for ties.

    Groups with fewer than ``min_n`` rows or a constant side give no row.
    """
    ranked = pairs.select(*group, average_rank(x, *group).alias("_rx"), average_rank(y, *group).alias("_ry"))
    out = ranked.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), rank_pearson("_rx", "_ry").alias("ic"))
    return out.where((F.col("n") >= min_n) & F.col("ic").isNotNull())


def _rank_correlations(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per column: the rows that both matrices have, and their Spearman correlation as :func:`rank_pearson` gives it, else NaN."""
    known = ~np.isnan(x) & ~np.isnan(y)
    rx, ry = (pd.DataFrame(np.where(known, side, np.nan)).rank().fillna(0.0).to_numpy() for side in (x, y))
    n, sx, sy = known.sum(axis=0), rx.sum(axis=0), ry.sum(axis=0)
    vx, vy = n * (rx * rx).sum(axis=0) - sx * sx, n * (ry * ry).sum(axis=0) - sy * sy
    return n, np.where((vx > 0) & (vy > 0), (n * (rx * ry).sum(axis=0) - sx * sy) / np.sqrt(vx * vy), np.nan)


def factor_ic(rows: DataFrame, names: Sequence[str], min_n: int = 3) -> DataFrame:
    """``signal_date, factor, n, ic``: rank correlation of each factor with the label on each date.

    ``rows`` is ``signal_date, label`` and the factors. Each factor counts the stocks that have it and a
    label, ``min_n`` at least; where one side is constant there is no row.
    """
    names = list(names)

    def on_date(day: pa.Table, x: np.ndarray) -> pa.Table:
        label = day.column("label").to_numpy()
        n, ic = _rank_correlations(x, np.broadcast_to(label[:, None], x.shape))
        at = np.flatnonzero((n >= min_n) & ~np.isnan(ic))
        return pa.table({"signal_date": day.column("signal_date").take(pa.array(np.zeros(len(at), int))), "factor": pa.array([names[k] for k in at], pa.string()), "n": n[at], "ic": ic[at]})

    return _by_date(rows.where("label is not null"), names, ["signal_date", "label"], on_date, "signal_date date, factor string, n long, ic double")


def factor_turnover(values: DataFrame, schedule: DataFrame, names: Sequence[str] | None = None, min_n: int = 3) -> DataFrame:
    """``factor, pairs, mean_autocorr``: how alike each factor ranks stocks on neighbouring signal dates.

    ``values`` is ``DT, TRADE_CODE`` and the factors ``names`` on signal dates, or without names ``DT,
    TRADE_CODE, factor, value``. Each pair of dates compares the codes with a value on both; values are
    rounded to 9 decimals, so that noise breaks no ties. Each date's stocks go to the tasks of two pairs.
    """
    if names is None:
        names = sorted(r.factor for r in values.select("factor").distinct().collect())
        values = values.groupBy("DT", "TRADE_CODE").pivot("factor", names).agg(F.first("value"))
    names = list(names)
    dates = schedule.select("signal_date").distinct()
    # A pair goes by its earlier date.
    before = dates.select("signal_date", F.lag("signal_date").over(Window.orderBy("signal_date")).alias("before"))
    sides = before.select(F.col("signal_date").alias("DT"), F.explode(F.array("signal_date", "before")).alias("pair"))

    def on_pair(stocks: pa.Table, x: np.ndarray) -> pa.Table:
        codes = stocks.column("TRADE_CODE").to_pandas()
        later = stocks.column("later").to_numpy()
        before, after = ({c: k for c, k in zip(codes[side], np.flatnonzero(side), strict=True)} for side in (~later, later))
        both = [(k, after[c]) for c, k in before.items() if c in after]
        if len(both) < min_n:
            return pa.table({"factor": pa.array([], pa.string()), "ic": pa.array([], pa.float64())})
        a, b = np.array(both).T
        n, ic = _rank_correlations(x[a], x[b])
        at = np.flatnonzero((n >= min_n) & ~np.isnan(ic))
        return pa.table({"factor": pa.array([names[k] for k in at], pa.string()), "ic": ic[at]})

    rounded = values.select("DT", "TRADE_CODE", *[F.round(n, 9).alias(n) for n in names])
    paired = rounded.join(F.broadcast(sides.where("pair is not null")), "DT").withColumn("later", F.col("DT") > F.col("pair"))
    return _by_date(paired, names, ["pair", "TRADE_CODE", "later"], on_pair, "factor string, ic double").groupBy("factor").agg(
        F.count("*").alias("pairs"), F.avg("ic").alias("mean_autocorr"))


def ic_summary(ic: DataFrame) -> DataFrame:
    """Per factor: dates, mean IC, its sample deviation, their ratio and the share above zero."""
    out = ic.groupBy("factor").agg(
        F.count(F.lit(1)).alias("dates"), F.avg("ic").alias("mean_ic"), F.stddev_samp("ic").alias("ic_std"),
        F.avg(F.when(F.col("ic") > 0, 1.0).otherwise(0.0)).alias("hit_rate"))
    return out.select("factor", "dates", "mean_ic", "ic_std",
                      F.when(F.col("ic_std") != 0, F.col("mean_ic") / F.col("ic_std")).alias("ic_ir"), "hit_rate")


def quantile_returns(rows: DataFrame, names: Sequence[str], buckets: int = 5, min_n: int = 5) -> DataFrame:
    """Per signal date and factor: buckets of the factor (ascending, ties by code) and each bucket's mean label.

    ``rows`` is ``signal_date, TRADE_CODE, label`` and the factors.
    """
    names = list(names)

    def on_date(day: pa.Table, x: np.ndarray) -> pa.Table:
        by_code = np.argsort(day.column("TRADE_CODE").to_numpy().astype(str), kind="stable")
        x, label = x[by_code], day.column("label").to_numpy()[by_code]
        order, n = np.argsort(x, axis=0, kind="stable"), (~np.isnan(x)).sum(axis=0)
        found = []
        for k in np.flatnonzero(n >= min_n):
            bucket = buckets * np.arange(n[k]) // n[k]
            stocks = np.bincount(bucket, minlength=buckets)
            sums = np.bincount(bucket, label[order[: n[k], k]], buckets)
            found += [(names[k], b + 1, stocks[b], sums[b] / stocks[b]) for b in np.flatnonzero(stocks)]
        factor, bucket, stocks, means = zip(*found, strict=True) if found else ((), (), (), ())
        return pa.table({"signal_date": day.column("signal_date").take(pa.array(np.zeros(len(found), int))), "factor": pa.array(factor, pa.string()),
                         "bucket": pa.array(bucket, pa.int32()), "stocks": pa.array(stocks, pa.int64()), "mean_label": pa.array(means, pa.float64())})

    return _by_date(rows.where("label is not null"), names, ["signal_date", "TRADE_CODE", "label"], on_date,
                    "signal_date date, factor string, bucket int, stocks long, mean_label double")


def _unit_columns(x: np.ndarray) -> np.ndarray:
    """Columns with mean 0 and length 1; a constant one becomes NaN."""
    x = np.where(np.ptp(x, axis=0) > 0, x - x.mean(0), np.nan)
    return x / np.sqrt((x * x).sum(0))


def _pairwise_corr(names: Sequence[str], min_n: int) -> Callable[[pa.Table, np.ndarray], pa.Table]:
    names = np.asarray(names)
    ia, ib = np.triu_indices(len(names), k=1)

    def per_date(_: pa.Table, values: np.ndarray) -> pa.Table:
        # Factors that the same stocks have form a block, and any two blocks have their stocks in common.
        present, block = np.unique(~np.isnan(values), axis=1, return_inverse=True)
        blocks = [np.flatnonzero(block.ravel() == k) for k in range(present.shape[1])]
        corr = np.full((len(names), len(names)), np.nan)
        for a, b in combinations_with_replacement(range(len(blocks)), 2):
            stocks = present[:, a] & present[:, b]
            if stocks.sum() >= min_n:
                left, right = (_unit_columns(values[np.ix_(stocks, blocks[k])]) for k in (a, b))
                part = left.T @ right
                corr[np.ix_(blocks[a], blocks[b])], corr[np.ix_(blocks[b], blocks[a])] = part, part.T
        found = corr[ia, ib]
        keep = ~np.isnan(found)
        return pa.table({"factor_a": pa.array(names[ia[keep]].tolist(), pa.string()), "factor_b": pa.array(names[ib[keep]].tolist(), pa.string()), "corr": found[keep]})

    return per_date


CORR_SCHEMA = T.StructType([T.StructField("factor_a", T.StringType()), T.StructField("factor_b", T.StringType()),
                            T.StructField("corr", T.DoubleType())])


def factor_correlation(wide: DataFrame, names: Sequence[str], min_n: int = 3) -> DataFrame:
    """Mean over dates of the pairwise-complete Pearson correlation of every factor pair.

    Each pair counts the stocks that have both factors, ``min_n`` at least. Spark partitions the
    dates; one date's cross-section is turned into its correlations by a few matrix products,
    and a partial aggregate averages these over the dates.
    """
    names = sorted(names)
    daily = _by_date(wide, names, ["DT"], _pairwise_corr(names, min_n), CORR_SCHEMA)
    return daily.groupBy("factor_a", "factor_b").agg(F.count(F.lit(1)).alias("dates"),
                                                     F.avg("corr").alias("mean_corr"))


PRUNED_SCHEMA = "factor string, pos int, ic_ir double, kept boolean, repeats string, corr double"


def prune_factors(rows: DataFrame, names: Sequence[str], max_corr: float = 0.9) -> DataFrame:
    """``factor, pos, ic_ir, kept, repeats, corr``: which factors to keep, the most predictive first.

    ``rows`` is ``signal_date, TRADE_CODE, label`` and the factors. In order of absolute ``ic_ir``
    (``pos``) a factor is kept unless its absolute mean correlation with a kept one exceeds
    ``max_corr``; ``repeats`` names that one. A factor without ``ic_ir`` is not kept. Values are
    rounded to 9 decimals, so that noise breaks no ties. Spark computes both statistics; the choice
    itself looks at one number per factor and per pair of factors.
    """
    rounded = rows.select("signal_date", "TRADE_CODE", "label", *[F.when(~F.isnan(n), F.round(n, 9)).alias(n) for n in names])
    strength = {r.factor: r.ic_ir for r in ic_summary(factor_ic(rounded, names)).collect() if r.ic_ir is not None}
    alike = {frozenset((r.factor_a, r.factor_b)): r.mean_corr
             for r in factor_correlation(rounded.withColumnRenamed("signal_date", "DT"), names).collect()}
    kept, out = [], [(n, None, None, False, None, None) for n in names if n not in strength]
    for pos, name in enumerate(sorted(strength, key=lambda n: (-abs(strength[n]), n)), 1):
        clashes = [(-abs(c), other, c) for other in kept if abs(c := alike.get(frozenset((name, other)), 0.0)) > max_corr]
        _, repeats, corr = min(clashes, default=(None, None, None))
        if not clashes:
            kept.append(name)
        out.append((name, pos, strength[name], not clashes, repeats, corr))
    return rows.sparkSession.createDataFrame(out, PRUNED_SCHEMA)
