"""Shared SQL building blocks for the reference SQL of the jobs.

The reference SQL states each job's result in plain SQL over the raw tables (registered as views
under their table names), independent of the DataFrame code, so tests can compare the two.
"""

from __future__ import annotations

MAIN_BOARD_SQL_LIST = "('000', '001', '002', '003', '600', '601', '603', '605')"

# Different versions written at the same UPDATE_TIME: greatest values first, nulls lowest.
VERSION_TIEBREAK = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "SEC_NAME", "OPEN", "HIGH", "LOW", "CLOSE", "PREV_CLOSE", "VOLUME", "AMOUNT", "PCT_CHG", "TURN",
    "ADJ_FACTOR", "TRADE_STATUS", "IS_ST"))

# One row per (DT, TRADE_CODE): the version with the latest UPDATE_TIME.
BARS = f"""bars AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY DT, TRADE_CODE ORDER BY UPDATE_TIME DESC, {VERSION_TIEBREAK}) AS _rn
    FROM marketinfo) WHERE _rn = 1
)"""

# Traded bars with adjusted prices and the per-symbol bar number.
TRADED = """traded AS (
  SELECT DT, TRADE_CODE, IS_ST,
    CAST(OPEN AS DOUBLE) * ADJ_FACTOR AS O, CAST(HIGH AS DOUBLE) * ADJ_FACTOR AS H,
    CAST(LOW AS DOUBLE) * ADJ_FACTOR AS L, CAST(CLOSE AS DOUBLE) * ADJ_FACTOR AS C,
    CAST(VOLUME AS DOUBLE) AS V, CAST(AMOUNT AS DOUBLE) * ADJ_FACTOR AS A,
    row_number() OVER (PARTITION BY TRADE_CODE ORDER BY DT) AS n
  FROM bars
  WHERE VOLUME > 0 AND ADJ_FACTOR IS NOT NULL AND OPEN > 0 AND HIGH > 0 AND LOW > 0 AND CLOSE > 0
)"""

LIMIT_PCT = """CASE WHEN IS_ST THEN 0.05
      WHEN substr(TRADE_CODE, 1, 3) IN ('300', '301') AND DT >= DATE '2020-08-24' THEN 0.20
      WHEN substr(TRADE_CODE, 1, 3) IN ('300', '301') THEN 0.10
      WHEN substr(TRADE_CODE, 1, 3) = '688' THEN 0.20
      WHEN substr(TRADE_CODE, 1, 3) IN ('830', '870') THEN 0.30
      ELSE 0.10 END"""

FLAGS = f"""flags AS (
  SELECT DT, TRADE_CODE,
    CASE WHEN TRADE_STATUS = 'NEW_LISTING' THEN NULL
         ELSE CAST(round(PREV_CLOSE * (1 + {LIMIT_PCT}), 2) AS DECIMAL(12,2)) END AS limit_price,
    CASE WHEN TRADE_STATUS = 'NEW_LISTING' THEN false
         ELSE CLOSE >= CAST(round(PREV_CLOSE * (1 + {LIMIT_PCT}), 2) AS DECIMAL(12,2)) END AS limit_up
  FROM bars
)"""

SCHEDULE = """sessions AS (SELECT CAL_DATE AS DT FROM trade_calendar WHERE IS_OPEN),
pairs AS (SELECT lag(DT) OVER (ORDER BY DT) AS signal_date, DT AS exec_date FROM sessions),
weeks AS (SELECT CAST(date_trunc('week', DT) AS DATE) AS week_start, max(DT) AS exec_date
          FROM sessions GROUP BY 1),
sched AS (
  SELECT w.week_start, p.signal_date, w.exec_date FROM weeks w JOIN pairs p USING (exec_date)
  WHERE p.signal_date IS NOT NULL
    AND w.week_start + 6 <= (SELECT max(CAL_DATE) FROM trade_calendar)
)"""

MOMENTUM = """mom AS (
  SELECT DT, TRADE_CODE, IS_ST,
    CASE WHEN n >= 41 THEN C / nullif(lag(C, 20) OVER (PARTITION BY TRADE_CODE ORDER BY DT), 0) - 1 END AS pred
  FROM traded
)"""

SLOW_MOMENTUM = MOMENTUM.replace("n >= 41", "n >= 121").replace("lag(C, 20)", "lag(C, 60)")

# Every selection step of the weekly momentum baskets.
SELECTION = f"""scores AS (
  SELECT s.signal_date, m.TRADE_CODE, m.pred
  FROM mom m JOIN sched s ON m.DT = s.signal_date
  LEFT JOIN flags f ON f.DT = m.DT AND f.TRADE_CODE = m.TRADE_CODE
  WHERE substr(trim(m.TRADE_CODE), 1, 3) IN {MAIN_BOARD_SQL_LIST} AND m.IS_ST = false
    AND m.pred IS NOT NULL AND NOT isnan(m.pred) AND coalesce(f.limit_up, true) = false
),
cands AS (
  SELECT signal_date, TRADE_CODE, pred,
    CAST(row_number() OVER (PARTITION BY signal_date ORDER BY pred DESC, TRADE_CODE ASC) AS INTEGER) AS rank
  FROM scores QUALIFY rank <= 20
),
surv AS (
  SELECT c.signal_date, s.exec_date, c.TRADE_CODE, c.pred, c.rank
  FROM cands c JOIN sched s USING (signal_date)
  WHERE EXISTS (SELECT 1 FROM bars b JOIN flags f USING (DT, TRADE_CODE)
                WHERE b.DT = s.exec_date AND b.TRADE_CODE = c.TRADE_CODE AND b.VOLUME > 0
                  AND coalesce(f.limit_up, true) = false)
),
basket AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY signal_date ORDER BY rank) AS INTEGER) AS pos
  FROM surv QUALIFY pos <= 10
),
signals AS (
  SELECT TRADE_CODE, CAST(1.0 AS DOUBLE) / count(*) OVER (PARTITION BY signal_date) AS weight,
         pred, signal_date, exec_date
  FROM basket
)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


SIGNALS_CTES = (BARS, TRADED, FLAGS, SCHEDULE, MOMENTUM, SELECTION)
STAND_IN_CTES = (BARS, TRADED, FLAGS, SCHEDULE, SLOW_MOMENTUM, SELECTION)

# Each bar in the version it had at the end of its own day.
BARS_ON_TIME = BARS.replace("FROM marketinfo)", "FROM marketinfo WHERE CAST(UPDATE_TIME AS DATE) <= DT)")

# 20-bar momentum on each signal date, from the versions of all earlier bars known on that date.
MOMENTUM_AS_KNOWN = f"""known AS (
  SELECT s.signal_date, m.* FROM (SELECT DISTINCT signal_date FROM sched) s
  JOIN marketinfo m ON m.DT <= s.signal_date AND CAST(m.UPDATE_TIME AS DATE) <= s.signal_date
  QUALIFY row_number() OVER (PARTITION BY signal_date, DT, TRADE_CODE ORDER BY UPDATE_TIME DESC, {VERSION_TIEBREAK}) = 1
),
known_traded AS (
  SELECT signal_date, DT, TRADE_CODE, IS_ST, CAST(CLOSE AS DOUBLE) * ADJ_FACTOR AS C
  FROM known
  WHERE VOLUME > 0 AND ADJ_FACTOR IS NOT NULL AND OPEN > 0 AND HIGH > 0 AND LOW > 0 AND CLOSE > 0
),
numbered AS (
  SELECT *, row_number() OVER past AS n, lag(C, 20) OVER past AS base FROM known_traded
  WINDOW past AS (PARTITION BY signal_date, TRADE_CODE ORDER BY DT)
),
mom AS (SELECT DT, TRADE_CODE, IS_ST, C / base - 1 AS pred FROM numbered WHERE DT = signal_date AND n >= 41)"""

KNOWN_THEN_CTES = (BARS_ON_TIME, FLAGS, SCHEDULE, MOMENTUM_AS_KNOWN, SELECTION)
