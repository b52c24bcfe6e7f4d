"""Data-quality jobs: rule checks, late corrections, reconciliation, coverage, spells, universe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.codes import MAIN_BOARD_PREFIXES, has_prefix
from panelforge.operators import quality as qa
from panelforge.operators.selection import limit_up_flags
from panelforge.operators.versions import latest_bars
from panelforge.plans import sql
from panelforge.plans.refresh import HISTORY_CTES
from panelforge.session import run_folder
from panelforge.sources import history as hs
from panelforge.sources import tables
from panelforge.sources.snapshots import write_parquet


def _bars(spark: SparkSession, folder: str) -> DataFrame:
    return latest_bars(tables.marketinfo(spark, folder))


def bar_quality_checks(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rule violations of the distinct source rows; clean rows and failures are both written."""
    target = target or run_folder(spark, "bar_quality_checks")
    clean, failures = qa.quality_checks(tables.marketinfo(spark, folder))
    write_parquet(clean, f"{target}/clean")
    return write_parquet(failures, f"{target}/quarantine")


def late_corrections_report(spark: SparkSession, folder: str) -> DataFrame:
    """Source versions written after their session day, and whether the refresh fetches them."""
    mark = hs.history_mark(hs.import_history(tables.bar_history(spark, folder)).typed)
    return qa.late_corrections(tables.marketinfo(spark, folder), mark)


def history_source_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Bars where the stored history and the source's latest version disagree."""
    typed = hs.import_history(tables.bar_history(spark, folder)).typed
    return qa.history_source_diff(typed, _bars(spark, folder))


def symbol_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: first and last bar, bar counts, missing sessions and pool membership."""
    return qa.symbol_coverage(_bars(spark, folder), tables.trade_calendar(spark, folder),
                              tables.stock_pool(spark, folder))


def suspension_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's suspension spells inside its listed life."""
    return qa.suspension_spells(_bars(spark, folder), tables.trade_calendar(spark, folder))


def st_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's risk-warning spells."""
    return qa.st_spells(_bars(spark, folder))


def limit_up_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive limit-up closes per stock."""
    bars = _bars(spark, folder)
    return qa.limit_up_streaks(bars, limit_up_flags(bars))


def main_board_filter(spark: SparkSession, folder: str, prefixes=MAIN_BOARD_PREFIXES) -> DataFrame:
    """Bars of main-board stocks only."""
    bars = _bars(spark, folder)
    return bars.where(has_prefix("TRADE_CODE", prefixes))


def exclude_st(spark: SparkSession, folder: str) -> DataFrame:
    """Bars of stocks not under risk warning on that date."""
    bars = _bars(spark, folder)
    return bars.where(F.col("IS_ST") == F.lit(False))


# ---------------------------------------------------------------------------------------------
# Reference SQL.

RULES = """rows AS (SELECT DISTINCT * FROM marketinfo),
rules AS (
  SELECT DT, TRADE_CODE, UPDATE_TIME, unnest([
    CASE WHEN OPEN IS NULL OR HIGH IS NULL OR LOW IS NULL OR CLOSE IS NULL THEN 'null_price' END,
    CASE WHEN OPEN <= 0 OR HIGH <= 0 OR LOW <= 0 OR CLOSE <= 0 OR PREV_CLOSE <= 0 THEN 'nonpositive_price' END,
    CASE WHEN HIGH < LOW THEN 'high_below_low' END,
    CASE WHEN OPEN > HIGH OR OPEN < LOW OR CLOSE > HIGH OR CLOSE < LOW THEN 'outside_range' END,
    CASE WHEN VOLUME IS NULL OR VOLUME < 0 THEN 'bad_volume' END,
    CASE WHEN (TRADE_STATUS = 'SUSPENDED' AND VOLUME > 0) OR (TRADE_STATUS = 'TRADING' AND VOLUME = 0)
         THEN 'status_mismatch' END]) AS rule
  FROM rows
)"""

BAR_QUALITY_CHECKS_SQL = sql.with_ctes(RULES, body="SELECT * FROM rules WHERE rule IS NOT NULL")
LATE_CORRECTIONS_REPORT_SQL = sql.with_ctes(HISTORY_CTES, """rows AS (SELECT DISTINCT * FROM marketinfo),
firsts AS (SELECT DT, TRADE_CODE, min(UPDATE_TIME) AS fw FROM rows GROUP BY 1, 2)""", body="""SELECT r.DT, r.TRADE_CODE,
  r.UPDATE_TIME, r.CLOSE, r.VOLUME, CAST(CAST(r.UPDATE_TIME AS DATE) - r.DT AS INTEGER) AS days_late,
  f.fw < r.UPDATE_TIME AS replaces_version, r.DT > (SELECT m FROM mark) AS fetched
FROM rows r JOIN firsts f USING (DT, TRADE_CODE) WHERE CAST(r.UPDATE_TIME AS DATE) > r.DT""")
HISTORY_SOURCE_RECONCILE_SQL = sql.with_ctes(HISTORY_CTES, sql.BARS, """hk AS (
  SELECT DT, TRADE_CODE, count(DISTINCT (OPEN, HIGH, LOW, CLOSE, VOLUME)) AS versions,
         min(struct_pack(o_missing := OPEN IS NULL, OPEN, h_missing := HIGH IS NULL, HIGH,
                         l_missing := LOW IS NULL, LOW, c_missing := CLOSE IS NULL, CLOSE,
                         v_missing := VOLUME IS NULL, VOLUME)) AS v FROM hist GROUP BY 1, 2),
hv AS (SELECT DT, TRADE_CODE, versions, v.OPEN AS h_open, v.HIGH AS h_high, v.LOW AS h_low, v.CLOSE AS h_close,
              v.VOLUME AS h_volume FROM hk),
sv AS (SELECT * FROM bars WHERE DT <= (SELECT m FROM mark)
       AND TRADE_CODE IN (SELECT TRADE_CODE FROM hist)),
j AS (SELECT coalesce(h.DT, s.DT) AS DT, coalesce(h.TRADE_CODE, s.TRADE_CODE) AS TRADE_CODE,
        CASE WHEN h.DT IS NULL THEN 'missing_in_history' WHEN s.DT IS NULL THEN 'missing_in_source'
             WHEN h.versions > 1 OR h.h_open IS DISTINCT FROM s.OPEN OR h.h_high IS DISTINCT FROM s.HIGH
               OR h.h_low IS DISTINCT FROM s.LOW OR h.h_close IS DISTINCT FROM s.CLOSE
               OR h.h_volume IS DISTINCT FROM s.VOLUME THEN 'different' END AS status,
        h.h_close AS hist_close, s.CLOSE AS src_close, h.h_volume AS hist_volume, s.VOLUME AS src_volume
      FROM hv h FULL OUTER JOIN sv s ON h.DT = s.DT AND h.TRADE_CODE = s.TRADE_CODE)""",
                                             body="SELECT * FROM j WHERE status IS NOT NULL")
SYMBOL_COVERAGE_SQL = sql.with_ctes(sql.BARS, """per AS (SELECT TRADE_CODE, min(DT) AS first_dt, max(DT) AS last_dt,
  count(*) AS bars, count(*) FILTER (WHERE VOLUME > 0) AS traded_bars,
  count(*) FILTER (WHERE DT IN (SELECT CAL_DATE FROM trade_calendar WHERE IS_OPEN)) AS on_sessions
  FROM bars GROUP BY 1)""", body="""SELECT p.TRADE_CODE, first_dt, last_dt, bars, traded_bars,
  (SELECT count(*) FROM trade_calendar c WHERE c.IS_OPEN AND c.CAL_DATE BETWEEN first_dt AND last_dt) AS sessions,
  (SELECT count(*) FROM trade_calendar c WHERE c.IS_OPEN AND c.CAL_DATE BETWEEN first_dt AND last_dt) - on_sessions
    AS missing_sessions,
  s.TRADE_CODE IS NOT NULL AS in_pool, s.STYLE AS style
FROM per p LEFT JOIN stock_pool s USING (TRADE_CODE)""")
SUSPENSION_REPORT_SQL = sql.with_ctes(sql.BARS, """life AS (SELECT TRADE_CODE, min(DT) AS f, max(DT) AS l FROM bars GROUP BY 1),
grid AS (SELECT l.TRADE_CODE, c.CAL_DATE AS DT FROM life l JOIN trade_calendar c
         ON c.IS_OPEN AND c.CAL_DATE BETWEEN l.f AND l.l),
g2 AS (SELECT g.TRADE_CODE, g.DT, b.TRADE_CODE IS NOT NULL AS has_row, coalesce(b.VOLUME, 0) > 0 AS active
       FROM grid g LEFT JOIN bars b USING (TRADE_CODE, DT)),
g3 AS (SELECT *, row_number() OVER (PARTITION BY TRADE_CODE ORDER BY DT)
                 - row_number() OVER (PARTITION BY TRADE_CODE, active ORDER BY DT) AS grp FROM g2)""",
                                      body="""SELECT TRADE_CODE, min(DT) AS start_dt, max(DT) AS end_dt, count(*) AS sessions,
  count(*) FILTER (WHERE has_row) AS with_rows FROM g3 WHERE NOT active GROUP BY TRADE_CODE, grp""")
ST_SPELLS_SQL = sql.with_ctes(sql.BARS, """s AS (SELECT *, coalesce(IS_ST, false) AS st,
  row_number() OVER (PARTITION BY TRADE_CODE ORDER BY DT)
  - row_number() OVER (PARTITION BY TRADE_CODE, coalesce(IS_ST, false) ORDER BY DT) AS grp FROM bars)""",
                              body="""SELECT TRADE_CODE, min(DT) AS start_dt, max(DT) AS end_dt, count(*) AS bars,
  regexp_replace(arg_min(SEC_NAME, DT), '^[\\s\\x{3000}]+|[\\s\\x{3000}]+$', '', 'g') AS name_at_start
FROM s WHERE st GROUP BY TRADE_CODE, grp""")
LIMIT_UP_STREAKS_SQL = sql.with_ctes(sql.BARS, sql.FLAGS, """t AS (SELECT b.TRADE_CODE, b.DT, coalesce(f.limit_up, false) AS up
  FROM bars b JOIN flags f USING (DT, TRADE_CODE) WHERE b.VOLUME > 0),
s AS (SELECT *, row_number() OVER (PARTITION BY TRADE_CODE ORDER BY DT)
  - row_number() OVER (PARTITION BY TRADE_CODE, up ORDER BY DT) AS grp FROM t)""",
                                     body="""SELECT TRADE_CODE, min(DT) AS start_dt, max(DT) AS end_dt,
  CAST(count(*) AS INTEGER) AS length FROM s WHERE up GROUP BY TRADE_CODE, grp""")
MAIN_BOARD_FILTER_SQL = sql.with_ctes(sql.BARS, body=f"""SELECT * FROM bars
WHERE substr(trim(TRADE_CODE), 1, 3) IN {sql.MAIN_BOARD_SQL_LIST}""")
EXCLUDE_ST_SQL = sql.with_ctes(sql.BARS, body="SELECT * FROM bars WHERE IS_ST = false")
