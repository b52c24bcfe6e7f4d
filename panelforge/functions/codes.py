"""Security codes: six digits plus an exchange suffix; the first three digits mark the board."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code prefixes of the main boards of the Shanghai and Shenzhen exchanges.
MAIN_BOARD_PREFIXES = ("000", "001", "002", "003", "600", "601", "603", "605")
# Growth board (ChiNext), tech board (STAR) and regional exchange prefixes.
GROWTH_BOARD_PREFIXES = ("300", "301")
TECH_BOARD_PREFIXES = ("688",)
REGIONAL_PREFIXES = ("830", "870")


def clean_code(col: str | Column = "TRADE_CODE") -> Column:
    """Trim blanks and upper-case a code, as feeds deliver ``600000.sh `` and the like."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def board_prefix(col: str | Column = "TRADE_CODE") -> Column:
    """The three-digit board prefix of a code."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, 3)


def has_prefix(col: str | Column, prefixes) -> Column:
    """True where the trimmed code starts with one of ``prefixes``."""
    c = F.col(col) if isinstance(col, str) else col
    return board_prefix(F.trim(c)).isin(list(prefixes))
