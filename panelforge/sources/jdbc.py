"""Reading the vendor source table over JDBC with the refresh conditions pushed into the query.

Spark's JDBC source turns each predicate into one partition's ``WHERE`` clause, so the delta
after the mark is read in parallel date slices, and the pool condition travels as a literal
``IN`` list that the database evaluates (a semi-join would not be pushed down).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote(code: str) -> str:
    return "'" + code.replace("'", "''") + "'"


def date_slices(start: dt.date, end: dt.date, slices: int) -> list[tuple[dt.date, dt.date]]:
    """Split [start, end] into at most ``slices`` contiguous, non-overlapping date ranges."""
    days = (end - start).days + 1
    if days <= 0:
        return []
    step = max(1, -(-days // max(1, slices)))
    out, lo = [], start
    while lo <= end:
        hi = min(end, lo + dt.timedelta(days=step - 1))
        out.append((lo, hi))
        lo = hi + dt.timedelta(days=1)
    return out


def delta_predicates(mark: dt.date | None, until: dt.date, codes: list[str], slices: int = 8,
                     date_column: str = "DT", code_column: str = "TRADE_CODE") -> list[str]:
    """One ``WHERE`` clause per partition: a date slice after ``mark`` and the pool codes.

    Without a mark the first slice has no lower end, so it takes all older rows.
    """
    start = (mark + dt.timedelta(days=1)) if mark else until - dt.timedelta(days=365 * slices)
    pool = ", ".join(_quote(c) for c in sorted(set(codes)))
    pool_clause = f" AND {code_column} IN ({pool})" if codes else " AND 1 = 0"
    ranges = date_slices(start, until, slices)
    floors = [f"{date_column} >= '{lo.isoformat()}' AND " for lo, _ in ranges]
    if mark is None:
        floors[0] = ""
    return [f"{floor}{date_column} <= '{hi.isoformat()}'{pool_clause}"
            for floor, (_, hi) in zip(floors, ranges, strict=True)]


def read_delta(spark: SparkSession, url: str, table: str, mark: dt.date | None, until: dt.date,
               codes: list[str], properties: dict[str, str], slices: int = 8) -> DataFrame:
    """Every pool row of ``table`` dated after ``mark`` (up to ``until``), all columns.

    ``properties`` carries the driver class, user and password from the caller's configuration;
    ``slices`` caps the number of concurrent connections.
    """
    predicates = delta_predicates(mark, until, codes, slices)
    if not predicates:
        return spark.read.jdbc(url, table, properties=properties).where(F.lit(False))
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties)
