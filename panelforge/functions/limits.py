"""Daily price limits.

The exchange limit is a percentage of the reference price ``PREV_CLOSE``: 10% on the main board,
20% on the growth board (10% before the 2020-08-24 reform) and the tech board, 30% on the regional
exchange and 5% while a stock is under risk warning (ST). Limit prices are rounded half up to a
cent and computed in decimals, so 1.15 * 1.1 gives 1.27 exactly as the exchange does.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelforge.functions.codes import board_prefix

# Date from which growth-board (300/301) stocks trade with a 20% limit.
GROWTH_BOARD_REFORM = "2020-08-24"


def _dec(value: str) -> Column:
    return F.lit(Decimal(value)).cast("decimal(3,2)")


def limit_pct(code: str | Column = "TRADE_CODE", is_st: str | Column = "IS_ST",
              dt: str | Column = "DT") -> Column:
    """The limit as a decimal fraction for a bar, by risk-warning status, board and date."""
    code = F.col(code) if isinstance(code, str) else code
    is_st = F.col(is_st) if isinstance(is_st, str) else is_st
    dt = F.col(dt) if isinstance(dt, str) else dt
    prefix = board_prefix(code)
    return (
        F.when(is_st, _dec("0.05"))
        .when(prefix.isin("300", "301") & (dt >= F.lit(GROWTH_BOARD_REFORM).cast("date")), _dec("0.20"))
        .when(prefix.isin("300", "301"), _dec("0.10"))
        .when(prefix == "688", _dec("0.20"))
        .when(prefix.isin("830", "870"), _dec("0.30"))
        .otherwise(_dec("0.10"))
    )


def limit_up_price(prev_close: str | Column = "PREV_CLOSE", pct: Column | None = None) -> Column:
    """``PREV_CLOSE * (1 + pct)`` rounded half up to a cent, as ``decimal(12,2)``."""
    prev_close = F.col(prev_close) if isinstance(prev_close, str) else prev_close
    pct = limit_pct() if pct is None else pct
    return F.round(prev_close * (F.lit(Decimal("1.00")) + pct), 2).cast("decimal(12,2)")


def limit_down_price(prev_close: str | Column = "PREV_CLOSE", pct: Column | None = None) -> Column:
    """``PREV_CLOSE * (1 - pct)`` rounded half up to a cent, as ``decimal(12,2)``."""
    prev_close = F.col(prev_close) if isinstance(prev_close, str) else prev_close
    pct = limit_pct() if pct is None else pct
    return F.round(prev_close * (F.lit(Decimal("1.00")) - pct), 2).cast("decimal(12,2)")
