"""The 120 price-volume factors, computed over each symbol's traded bars.

Twenty-four formulas each run at five look-backs ``w`` = 5, 10, 20, 40, 60, giving
``alpha_001`` to ``alpha_120`` (formula ``b`` at look-back number ``i`` is ``alpha_{5b + i + 1}``).
``O, H, L, C`` are adjusted prices (price times ``ADJ_FACTOR``), ``V`` the volume and ``A`` the
adjusted traded value. ``n`` numbers a symbol's traded bars from 1, ``r = C / lag(C) - 1`` and
``x = C - lag(C)``; ``m`` is the mean ``r`` of all symbols on the bar's date. Aggregates run over
the current and ``w - 1`` earlier traded bars, deviations and covariances are sample ones, a
factor is null while ``n < 2w + 1`` and null wherever a divisor is zero.

Every step shares one partitioning by symbol, so the whole catalogue costs one shuffle of the bars.
A symbol's bars, no more than the calendar has sessions, are turned into its factors by array
operations; the market mean is a per-date aggregate, broadcast back by date.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.functions.stats import nullable

WINDOWS = (5, 10, 20, 40, 60)
N_FACTORS = 120
ALL_FACTORS = [f"alpha_{k:03d}" for k in range(1, N_FACTORS + 1)]

# Formula blocks, in alpha order; each block covers five consecutive factor numbers.
BLOCKS = (
    "momentum",                 # 001-005  C/lag(C,w) - 1
    "momentum_skip5",           # 006-010  lag(C,5)/lag(C,w+5) - 1
    "mean_reversion",           # 011-015  1 - C/avg(C)
    "intraday_reversal",        # 016-020  -avg(C/O - 1)
    "return_volatility",        # 021-025  stddev(r)
    "range_volatility",         # 026-030  sqrt(avg(ln(H/L)^2) / (4 ln 2))
    "relative_volume",          # 031-035  V/avg(V)
    "volume_variation",         # 036-040  stddev(V)/avg(V)
    "price_volume_corr",        # 041-045  covar(C,V)/(sd(C) sd(V))
    "illiquidity",              # 046-050  1e6 avg(|r|/A)
    "vwap_gap",                 # 051-055  C/(sum(A)/sum(V)) - 1
    "range_position",           # 056-060  (C - min L)/(max H - min L)
    "up_share",                 # 061-065  sum(max(x,0))/sum(|x|)
    "overnight_gap",            # 066-070  avg(O/lag(C) - 1)
    "return_skewness",          # 071-075  population skewness(r)
    "max_return",               # 076-080  max(r)
    "trend_slope",              # 081-085  covar(C,n)/(var(n) C)
    "signed_volume",            # 086-090  sum(sign(x) V)/sum(V)
    "path_efficiency",          # 091-095  |C - lag(C,w)|/sum(|x|)
    "market_beta",              # 096-100  covar(r,m)/var(m)
    "drawdown",                 # 101-105  C/max(C) - 1
    "worst_drawdown",           # 106-110  min(drawdown)
    "downside_deviation",       # 111-115  sqrt(avg(min(r,0)^2))
    "rms_drawdown",             # 116-120  sqrt(avg(drawdown^2))
)

FAMILIES = {
    "momentum": range(1, 11),
    "reversal": range(11, 21),
    "volatility": range(21, 31),
    "volume": range(31, 41),
    "differentiated": range(41, 101),
    "drawdown": range(101, 121),
}

_BAR_INPUTS = ("n", "O", "H", "L", "C", "V", "A", "C1", "r", "x", "m")


def symbol_order():
    """Each symbol's bars in date order: the one window all factors share."""
    return Window.partitionBy("TRADE_CODE").orderBy("DT")


def factor_name(number: int) -> str:
    return f"alpha_{number:03d}"


def family_names(family: str) -> list[str]:
    return [factor_name(k) for k in FAMILIES[family]]


def has_traded() -> Column:
    """Whether a bar has a positive volume, an adjustment factor and positive prices."""
    return (F.col("VOLUME") > 0) & F.nanvl("ADJ_FACTOR", F.lit(None).cast("double")).isNotNull() \
        & (F.col("OPEN") > 0) & (F.col("HIGH") > 0) & (F.col("LOW") > 0) & (F.col("CLOSE") > 0)


def traded_bars(bars: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bars that traded: positive volume, an adjustment factor and positive prices.

    Adds adjusted doubles ``O, H, L, C``, ``V``, ``A`` and the bar number ``n``; ``keep`` names
    source columns carried along (for example ``IS_ST``). NaN counts as missing, as it would
    otherwise stay in every later running sum of its stock.
    """
    missing = F.lit(None).cast("double")
    adj = F.nanvl("ADJ_FACTOR", missing)
    return bars.where(has_traded()).select(
        "DT", "TRADE_CODE", *keep,
        (F.col("OPEN").cast("double") * adj).alias("O"),
        (F.col("HIGH").cast("double") * adj).alias("H"),
        (F.col("LOW").cast("double") * adj).alias("L"),
        (F.col("CLOSE").cast("double") * adj).alias("C"),
        F.col("VOLUME").cast("double").alias("V"),
        (F.nanvl(F.col("AMOUNT").cast("double"), missing) * adj).alias("A"),
        F.row_number().over(symbol_order()).alias("n"),
    )


def with_returns(traded: DataFrame) -> DataFrame:
    """Adds ``C1`` (previous traded close), ``r`` and ``x`` to traded bars."""
    c1 = F.lag("C", 1).over(symbol_order())
    return traded.select("*", c1.alias("C1")) \
        .withColumn("r", F.try_divide(F.col("C"), F.col("C1")) - 1) \
        .withColumn("x", F.col("C") - F.col("C1"))


def market_mean(returns: DataFrame) -> DataFrame:
    """Mean ``r`` of all traded bars per date: one row per date, so bounded by the calendar."""
    return returns.groupBy("DT").agg(F.avg("r").alias("m"))


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a / b``, missing where ``b`` is zero."""
    return np.divide(a, b, out=np.full(len(a), np.nan), where=b != 0)


def _earlier(x: np.ndarray, bars: int) -> np.ndarray:
    """Each bar's value of ``x`` so many bars before."""
    return np.concatenate([np.full(min(bars, len(x)), np.nan), x[:-bars]])


def _extreme(x: np.ndarray, w: int, pick: np.ufunc) -> np.ndarray:
    """The least (``np.fmin``) or greatest (``np.fmax``) known value of each window, by doubling stretches."""
    out, size = x, 1
    while size < w:
        step = min(size, w - size)
        out, size = pick(out, _earlier(out, step)), size + step
    return out


class _History:
    """One symbol's bars in date order, with sums over windows as differences of running sums.

    ``sum over the last w bars = P(n) - P(n - w)`` with ``P`` the running sum of the symbol's bars,
    so a window costs the same whatever its length. Missing inputs count as 0 in ``P``; they are
    counted separately wherever an average must skip them. All results assume a full window.
    """

    def __init__(self, inputs: dict[str, np.ndarray]):
        self.inputs = inputs
        self.running: dict[tuple[str, ...], np.ndarray] = {}

    def sum(self, w: int, *names: str) -> np.ndarray:
        """Window sums of an input, or of the product of several."""
        if names not in self.running:
            self.running[names] = np.nancumsum(math.prod((self.inputs[n] for n in names[1:]), start=self.inputs[names[0]]))
        return self.running[names] - _earlier(self.running[names], w)

    def flat(self, w: int, name: str) -> np.ndarray:
        """Whether none of the window's w - 1 steps changes the input."""
        changes = f"{name} changes"
        if changes not in self.inputs:
            self.inputs[changes] = (self.inputs[name] != _earlier(self.inputs[name], 1)).astype("float64")
        return self.sum(w - 1, changes) == 0

    def var(self, w: int, x: str) -> np.ndarray:
        """Sample variance from power sums; exactly 0 for a flat window."""
        s1 = self.sum(w, x)
        return np.where(self.flat(w, x), 0.0, np.maximum(0.0, (self.sum(w, x, x) - s1 * s1 / w) / (w - 1)))

    def covar(self, w: int, x: str, y: str) -> np.ndarray:
        c = (self.sum(w, x, y) - self.sum(w, x) * self.sum(w, y) / w) / (w - 1)
        return np.where(self.flat(w, x) | self.flat(w, y), 0.0, c)

    def skew(self, w: int, x: str) -> np.ndarray:
        """Population skewness m3 / m2^1.5."""
        mean, e2, e3 = self.sum(w, x) / w, self.sum(w, x, x) / w, self.sum(w, x, x, x) / w
        m2 = e2 - mean * mean
        m3 = e3 - 3 * mean * e2 + 2 * mean * mean * mean
        return np.where(self.var(w, x) > 0, m3 / np.power(m2, 1.5), np.nan)


def _history(bars: dict[str, np.ndarray]) -> _History:
    O, H, L, C, V, A, C1, r, x = (bars[c] for c in ("O", "H", "L", "C", "V", "A", "C1", "r", "x"))
    illiquidity = _ratio(np.abs(r), A)
    return _History(bars | {
        "intraday": _ratio(C, O) - 1, "overnight": _ratio(O, C1) - 1, "range2": np.log(_ratio(H, L)) ** 2,
        "illiquidity": illiquidity, "illiquidity known": (~np.isnan(illiquidity)).astype("float64"),
        "up": np.where(x > 0, x, 0.0), "down": np.where(x < 0, -x, 0.0), "loss": np.where(r < 0, r, 0.0),
        "V up": np.where(x > 0, V, 0.0), "V down": np.where(x < 0, V, 0.0), "V flat": np.where(x == 0, V, 0.0)})


def _drawdown(h: _History, w: int) -> str:
    """The input that holds each bar's distance to the window's greatest close."""
    name = f"drawdown {w}"
    if name not in h.inputs:
        h.inputs[name] = _ratio(h.inputs["C"], _extreme(h.inputs["C"], w, np.fmax)) - 1
    return name


def _efficiency(h: _History, w: int) -> np.ndarray:
    """A path that only rises or only falls is exactly efficient."""
    C, up, down = h.inputs["C"], h.sum(w, "up"), h.sum(w, "down")
    moved = up + down
    return np.where((moved > 0) & ((up == 0) | (down == 0)), 1.0, _ratio(np.abs(C - _earlier(C, w)), moved))


def _range_position(h: _History, w: int) -> np.ndarray:
    low = _extreme(h.inputs["L"], w, np.fmin)
    return _ratio(h.inputs["C"] - low, _extreme(h.inputs["H"], w, np.fmax) - low)


#: Each block's formula over the last ``w`` bars of a history. Up and down moves are summed apart,
#: so a window without down moves has an ``up_share`` of exactly 1. The bar numbers of a full window
#: are consecutive: their sample variance is w(w+1)/12.
_FORMULAS: dict[str, Callable[[_History, int], np.ndarray]] = {
    "momentum": lambda h, w: _ratio(h.inputs["C"], _earlier(h.inputs["C"], w)) - 1,
    "momentum_skip5": lambda h, w: _ratio(_earlier(h.inputs["C"], 5), _earlier(h.inputs["C"], w + 5)) - 1,
    "mean_reversion": lambda h, w: 1 - _ratio(h.inputs["C"], h.sum(w, "C") / w),
    "intraday_reversal": lambda h, w: -(h.sum(w, "intraday") / w),
    "return_volatility": lambda h, w: np.sqrt(h.var(w, "r")),
    "range_volatility": lambda h, w: np.sqrt(h.sum(w, "range2") / w / (4 * math.log(2))),
    "relative_volume": lambda h, w: _ratio(h.inputs["V"], h.sum(w, "V") / w),
    "volume_variation": lambda h, w: _ratio(np.sqrt(h.var(w, "V")), h.sum(w, "V") / w),
    "price_volume_corr": lambda h, w: _ratio(h.covar(w, "C", "V"), np.sqrt(h.var(w, "C")) * np.sqrt(h.var(w, "V"))),
    "illiquidity": lambda h, w: 1e6 * _ratio(h.sum(w, "illiquidity"), h.sum(w, "illiquidity known")),
    "vwap_gap": lambda h, w: _ratio(h.inputs["C"], _ratio(h.sum(w, "A"), h.sum(w, "V"))) - 1,
    "range_position": _range_position,
    "up_share": lambda h, w: _ratio(h.sum(w, "up"), h.sum(w, "up") + h.sum(w, "down")),
    "overnight_gap": lambda h, w: h.sum(w, "overnight") / w,
    "return_skewness": lambda h, w: h.skew(w, "r"),
    "max_return": lambda h, w: _extreme(h.inputs["r"], w, np.fmax),
    "trend_slope": lambda h, w: _ratio(h.covar(w, "C", "n"), w * (w + 1) / 12.0 * h.inputs["C"]),
    "signed_volume": lambda h, w: _ratio(h.sum(w, "V up") - h.sum(w, "V down"),
                                         h.sum(w, "V up") + h.sum(w, "V down") + h.sum(w, "V flat")),
    "path_efficiency": _efficiency,
    "market_beta": lambda h, w: _ratio(h.covar(w, "r", "m"), h.var(w, "m")),
    "drawdown": lambda h, w: h.inputs[_drawdown(h, w)],
    "worst_drawdown": lambda h, w: _extreme(h.inputs[_drawdown(h, w)], w, np.fmin),
    "downside_deviation": lambda h, w: np.sqrt(h.sum(w, "loss", "loss") / w),
    "rms_drawdown": lambda h, w: np.sqrt(h.sum(w, _drawdown(h, w), _drawdown(h, w)) / w),
}


def _of_symbol(names: Sequence[str], keep: Sequence[str]) -> Callable[[pa.Table], pa.Table]:
    """A function from one symbol's bars to its factors; with a column ``asked``, of the bars where it holds."""
    asked = [(name, BLOCKS[(int(name.split("_")[1]) - 1) // 5], WINDOWS[(int(name.split("_")[1]) - 1) % 5]) for name in names]

    def factors(bars: pa.Table) -> pa.Table:
        bars = bars.sort_by("n")
        at = bars.column("asked").to_numpy() if "asked" in bars.column_names else np.ones(len(bars), bool)
        found = {c: bars.column(c).filter(pa.array(at)) for c in ("DT", "TRADE_CODE", *keep)}
        with np.errstate(all="ignore"):
            history = _history({c: bars.column(c).to_numpy().astype("float64") for c in _BAR_INPUTS if c in bars.column_names})
            for name, block, w in asked:
                found[name] = nullable(np.where(history.inputs["n"] >= 2 * w + 1, _FORMULAS[block](history, w), np.nan)[at])
        return pa.table(found)

    return factors


def factor_table(traded: DataFrame, names: Iterable[str] = ALL_FACTORS, keep: Sequence[str] = (),
                 market: DataFrame | None = None, dates: DataFrame | None = None) -> DataFrame:
    """Wide factor table: ``DT, TRADE_CODE, *keep`` and the requested ``alpha_`` columns.

    ``traded`` comes from :func:`traded_bars`. Only the requested formulas are computed, and the
    market-mean join happens only when a beta factor is requested. ``market(DT, m)`` gives the
    market's means where ``traded`` doesn't hold all bars of every date. With ``dates(DT)``, distinct
    ones, only the rows of these come back, each still computed from all bars before.
    """
    names = sorted(names)
    base = with_returns(traded)
    if any(BLOCKS[(int(n.split("_")[1]) - 1) // 5] == "market_beta" for n in names):
        # One row per trading date: bounded by the calendar whatever the number of symbols.
        base = base.join(F.broadcast(market_mean(base) if market is None else market), "DT", "left")
    inputs = [c for c in _BAR_INPUTS if c in base.columns]
    if dates is not None:
        base = base.join(F.broadcast(dates.select("DT", F.lit(True).alias("_on"))), "DT", "left").withColumn("asked", F.col("_on").isNotNull())
        inputs.append("asked")
    fields = [traded.schema[c] for c in ("DT", "TRADE_CODE", *keep)] + [T.StructField(n, T.DoubleType()) for n in names]
    return base.select("DT", "TRADE_CODE", *keep, *inputs).groupBy("TRADE_CODE") \
        .applyInArrow(_of_symbol(names, keep), T.StructType(fields))


def to_long(wide: DataFrame, names: Sequence[str], keys: Sequence[str] = ("DT", "TRADE_CODE"),
            name_col: str = "factor", value_col: str = "value") -> DataFrame:
    """Unpivot factor columns into ``(keys..., factor, value)`` rows, nulls kept.

    The values go through one array, as generated code for a row of 120 columns is too long to compile.
    """
    rows = wide.select(*keys, F.array(*names).alias("_values")).select(*keys, F.posexplode("_values").alias("_at", value_col))
    return rows.select(*keys, F.array(*[F.lit(n) for n in names])[F.col("_at")].alias(name_col), value_col)


def to_wide(long: DataFrame, names: Sequence[str], keys: Sequence[str] = ("DT", "TRADE_CODE"),
            name_col: str = "factor", value_col: str = "value") -> DataFrame:
    """Pivot ``(keys..., factor, value)`` rows back to one column per factor."""
    return long.groupBy(*keys).pivot(name_col, list(names)).agg(F.first(value_col))
