"""Data-quality reports on the bar tables: rule checks, reconciliation, coverage and spells.

Runs of consecutive bars or sessions ("spells") are found per symbol with one window ordered by
date: a run starts where the condition turns true, and a running count of starts numbers the
runs. Gaps between sessions use calendar session numbers, so "sessions between two dates" is
a subtraction after an equi-join to the calendar rather than a range join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators.calendar import session_index

# White space trimmed from security names, including the full-width (ideographic) space.
NAME_TRIM_PATTERN = r"^[\s\u3000]+|[\s\u3000]+$"

QUALITY_RULES = ("null_price", "nonpositive_price", "high_below_low", "outside_range", "bad_volume",
                 "status_mismatch")


def rule_conditions() -> dict[str, Column]:
    o, h, lo, c, pc, v = (F.col(x) for x in ("OPEN", "HIGH", "LOW", "CLOSE", "PREV_CLOSE", "VOLUME"))
    status = F.col("TRADE_STATUS")
    return {
        "null_price": o.isNull() | h.isNull() | lo.isNull() | c.isNull(),
        "nonpositive_price": (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0) | (pc <= 0),
        "high_below_low": h < lo,
        "outside_range": (o > h) | (o < lo) | (c > h) | (c < lo),
        "bad_volume": v.isNull() | (v < 0),
        "status_mismatch": ((status == "SUSPENDED") & (v > 0)) | ((status == "TRADING") & (v == 0)),
    }


def broken_rules(rows: DataFrame) -> DataFrame:
    """Adds ``rules``: the names of the rules a row breaks (a null comparison never fires)."""
    conds = rule_conditions()
    names = F.array(*[F.when(conds[r], F.lit(r)) for r in QUALITY_RULES])
    return rows.withColumn("rules", F.filter(names, lambda x: x.isNotNull()))


def quality_checks(source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, one row per failing row and rule) over the distinct source rows."""
    checked = broken_rules(source.distinct())
    clean = checked.where(F.size("rules") == 0).drop("rules")
    failures = checked.where(F.size("rules") > 0) \
        .select("DT", "TRADE_CODE", "UPDATE_TIME", F.explode("rules").alias("rule"))
    return clean, failures


def late_corrections(source: DataFrame, mark) -> DataFrame:
    """Source versions written on a later day than their session, with what the refresh does.

    ``replaces_version`` marks corrections (an earlier distinct version exists); ``fetched`` is
    true where the date-based refresh, which reads only rows after ``mark``, would see the row.
    """
    rows = source.distinct()
    first = rows.groupBy("DT", "TRADE_CODE").agg(F.min("UPDATE_TIME").alias("_first_write"))
    late = rows.where(F.to_date("UPDATE_TIME") > F.col("DT"))
    fetched = F.lit(False) if mark is None else (F.col("DT") > F.lit(mark))
    return late.join(first, ["DT", "TRADE_CODE"]).select(
        "DT", "TRADE_CODE", "UPDATE_TIME", "CLOSE", "VOLUME",
        F.datediff(F.to_date("UPDATE_TIME"), F.col("DT")).alias("days_late"),
        (F.col("_first_write") < F.col("UPDATE_TIME")).alias("replaces_version"),
        fetched.alias("fetched"),
    )


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def history_source_diff(history: DataFrame, bars: DataFrame) -> DataFrame:
    """Keys where the typed history and the latest source bars disagree or one side is missing.

    The scope is the history's codes up to its newest date. A history key stored with several
    different value sets counts as different.
    """
    compared = ("OPEN", "HIGH", "LOW", "CLOSE", "VOLUME")
    hist = history.groupBy("DT", "TRADE_CODE").agg(
        F.count_distinct(F.struct(*compared)).alias("_versions"),
        # Among different stored versions the smallest wins, present values before missing ones.
        F.min(F.struct(*[x for c in compared for x in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c))]))
        .alias("_h"))
    hist = hist.select("DT", "TRADE_CODE", "_versions",
                       *[F.col(f"_h.{c}").alias(f"h_{c}") for c in compared])
    scope_codes = history.select("TRADE_CODE").distinct()
    newest = history.agg(F.max("DT")).first()[0]
    src = bars.where(F.col("DT") <= F.lit(newest)).join(scope_codes, "TRADE_CODE", "left_semi") \
        .select("DT", "TRADE_CODE", *[F.col(c).alias(f"s_{c}") for c in compared], F.lit(True).alias("_in_src"))
    both = hist.withColumn("_in_hist", F.lit(True)).join(src, ["DT", "TRADE_CODE"], "full_outer")
    differs = F.col("_versions") > 1
    for c in compared:
        differs = differs | ~_same(f"h_{c}", f"s_{c}")
    status = (F.when(F.col("_in_hist").isNull(), "missing_in_history")
              .when(F.col("_in_src").isNull(), "missing_in_source")
              .when(differs, "different"))
    return both.select("DT", "TRADE_CODE", status.alias("status"),
                       F.col("h_CLOSE").alias("hist_close"), F.col("s_CLOSE").alias("src_close"),
                       F.col("h_VOLUME").alias("hist_volume"), F.col("s_VOLUME").alias("src_volume")) \
        .where(F.col("status").isNotNull())


def symbol_coverage(bars: DataFrame, calendar: DataFrame, pool: DataFrame) -> DataFrame:
    """Per code: first and last bar, bar counts, sessions in its span and those without a bar."""
    idx = F.broadcast(session_index(calendar))
    dated = bars.join(idx, "DT", "left")
    per = dated.groupBy("TRADE_CODE").agg(
        F.min("DT").alias("first_dt"), F.max("DT").alias("last_dt"),
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(F.col("VOLUME") > 0, 1)).alias("traded_bars"),
        F.count(F.when(F.col("IS_OPEN"), 1)).alias("_on_sessions"))
    first = idx.select(F.col("DT").alias("first_dt"), F.col("sessions_to_date").alias("_c0"),
                       F.col("IS_OPEN").alias("_open0"))
    last = idx.select(F.col("DT").alias("last_dt"), F.col("sessions_to_date").alias("_c1"))
    per = per.join(first, "first_dt", "left").join(last, "last_dt", "left")
    sessions = (F.coalesce("_c1", F.lit(0)) - F.coalesce("_c0", F.lit(0))
                + F.when(F.col("_open0"), 1).otherwise(0)).cast("bigint")
    styles = pool.select("TRADE_CODE", F.col("STYLE").alias("style"), F.lit(True).alias("_in_pool"))
    return per.join(styles, "TRADE_CODE", "left").select(
        "TRADE_CODE", "first_dt", "last_dt", "bars", "traded_bars", sessions.alias("sessions"),
        (sessions - F.col("_on_sessions")).alias("missing_sessions"),
        F.coalesce("_in_pool", F.lit(False)).alias("in_pool"), "style")


def suspension_spells(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Maximal runs of idle sessions (no bar, or no volume) inside each symbol's listed life.

    Active sessions and the two ends of the life are anchors; every gap of more than one
    session between consecutive anchors is a spell. A running count of idle bar rows gives the
    number of idle sessions that still have a row.
    """
    idx = session_index(calendar)
    by_num = F.broadcast(idx.where(F.col("IS_OPEN")).select(F.col("sessions_to_date").alias("_k"), "DT"))
    dated = bars.join(F.broadcast(idx), "DT", "left")
    life = dated.groupBy("TRADE_CODE").agg(
        F.min_by(F.struct("sessions_to_date", "IS_OPEN"), "DT").alias("_first"),
        F.max_by("sessions_to_date", "DT").alias("_last_k"))
    life = life.select("TRADE_CODE",
                       (F.col("_first.sessions_to_date") + F.when(F.col("_first.IS_OPEN"), 0).otherwise(1))
                       .alias("_first_k"), "_last_k")
    on_sessions = dated.where(F.col("IS_OPEN")).select(
        "TRADE_CODE", F.col("sessions_to_date").alias("_k"),
        (F.coalesce(F.col("VOLUME"), F.lit(0)) > 0).alias("_active"))
    anchors = on_sessions.where("_active").select("TRADE_CODE", "_k", F.lit(0).alias("_idle")) \
        .unionByName(life.select("TRADE_CODE", (F.col("_first_k") - 1).alias("_k"), F.lit(0).alias("_idle"))) \
        .unionByName(life.select("TRADE_CODE", (F.col("_last_k") + 1).alias("_k"), F.lit(0).alias("_idle")))
    idle_rows = on_sessions.where(~F.col("_active")).select("TRADE_CODE", "_k", F.lit(1).alias("_idle"))
    events = anchors.withColumn("_anchor", F.lit(True)) \
        .unionByName(idle_rows.withColumn("_anchor", F.lit(False)))
    order = Window.partitionBy("TRADE_CODE").orderBy("_k", "_idle")
    events = events.withColumn("_idle_seen", F.sum("_idle").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    a = events.where("_anchor").select("TRADE_CODE", "_k", "_idle_seen")
    prev = Window.partitionBy("TRADE_CODE").orderBy("_k")
    a = a.select("TRADE_CODE", "_k", "_idle_seen", F.lag("_k").over(prev).alias("_pk"),
                 F.lag("_idle_seen").over(prev).alias("_pseen"))
    gaps = a.where(F.col("_k") - F.col("_pk") > 1).select(
        "TRADE_CODE", (F.col("_pk") + 1).alias("_start_k"), (F.col("_k") - 1).alias("_end_k"),
        (F.col("_k") - F.col("_pk") - 1).cast("bigint").alias("sessions"),
        (F.col("_idle_seen") - F.col("_pseen")).cast("bigint").alias("with_rows"))
    start = by_num.select(F.col("_k").alias("_start_k"), F.col("DT").alias("start_dt"))
    end = by_num.select(F.col("_k").alias("_end_k"), F.col("DT").alias("end_dt"))
    return gaps.join(start, "_start_k").join(end, "_end_k") \
        .select("TRADE_CODE", "start_dt", "end_dt", "sessions", "with_rows")


def runs(rows: DataFrame, flag: Column) -> DataFrame:
    """Numbers maximal runs of consecutive rows (per code, by date) where ``flag`` is true.

    Adds ``_on`` and ``_run``; a null flag counts as false and ends a run.
    """
    on = F.coalesce(flag, F.lit(False))
    order = Window.partitionBy("TRADE_CODE").orderBy("DT")
    marked = rows.withColumn("_on", on).withColumn("_prev_on", F.lag("_on").over(order))
    start = F.col("_on") & ~F.coalesce(F.col("_prev_on"), F.lit(False))
    return marked.withColumn("_run", F.sum(F.when(start, 1).otherwise(0))
                             .over(order.rowsBetween(Window.unboundedPreceding, 0)))


def st_spells(bars: DataFrame) -> DataFrame:
    """Runs of consecutive bars flagged ST, with the trimmed name at the start."""
    marked = runs(bars, F.col("IS_ST"))
    return marked.where("_on").groupBy("TRADE_CODE", "_run").agg(
        F.min("DT").alias("start_dt"), F.max("DT").alias("end_dt"), F.count(F.lit(1)).alias("bars"),
        F.min_by("SEC_NAME", "DT").alias("_name")) \
        .select("TRADE_CODE", "start_dt", "end_dt", "bars",
                F.regexp_replace("_name", NAME_TRIM_PATTERN, "").alias("name_at_start"))


def limit_up_streaks(bars: DataFrame, flags: DataFrame) -> DataFrame:
    """Runs of consecutive limit-up closes over each code's bars with volume."""
    traded = bars.where(F.col("VOLUME") > 0).select("DT", "TRADE_CODE") \
        .join(flags.select("DT", "TRADE_CODE", "limit_up"), ["DT", "TRADE_CODE"])
    marked = runs(traded, F.col("limit_up"))
    return marked.where("_on").groupBy("TRADE_CODE", "_run").agg(
        F.min("DT").alias("start_dt"), F.max("DT").alias("end_dt"),
        F.count(F.lit(1)).cast("int").alias("length")) \
        .select("TRADE_CODE", "start_dt", "end_dt", "length")
