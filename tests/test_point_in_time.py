"""Baskets from what was known at the time, on small tables made up for the tests."""

from __future__ import annotations

import pytest
from oracle import same_rows
from rows import bar, d, marketinfo

from panelforge.operators.point_in_time import bars_on_time, momentum_as_known
from panelforge.plans import baskets

DAYS = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04", "2024-01-05", "2024-01-08"]


def test_later_corrections_and_late_bars_do_not_count(spark):
    rows = [bar(day, "000001.SZ", 10 + i) for i, day in enumerate(DAYS)]
    rows.append(bar("2024-01-03", "000001.SZ", 6, updated="2024-01-08 09:00:00"))
    rows += [bar(day, "000002.SZ", 10 + i, updated="2024-01-06 09:00:00" if i == 2 else None) for i, day in enumerate(DAYS)]
    schedule = spark.createDataFrame([(d("2024-01-05"),), (d("2024-01-08"),)], "signal_date date")
    found = {(r.DT.isoformat(), r.TRADE_CODE): r.pred for r in momentum_as_known(marketinfo(spark, rows), schedule, 2).collect()}
    assert found == {
        ("2024-01-05", "000001.SZ"): pytest.approx(14 / 12 - 1),
        ("2024-01-08", "000001.SZ"): pytest.approx(15 / 13 - 1),
        # The late bar was missing on the 5th, which left four.
        ("2024-01-08", "000002.SZ"): pytest.approx(15 / 13 - 1),
    }
    on_time = {(r.DT.isoformat(), r.TRADE_CODE): r.CLOSE for r in bars_on_time(marketinfo(spark, rows)).collect()}
    assert on_time["2024-01-03", "000001.SZ"] == 12 and ("2024-01-03", "000002.SZ") not in on_time


def test_correction_of_the_base_price_counts_once_it_is_written(spark):
    rows = [bar(day, "000001.SZ", 10 + i) for i, day in enumerate(DAYS)]
    rows.append(bar("2024-01-04", "000001.SZ", 5, updated="2024-01-08 09:00:00"))
    schedule = spark.createDataFrame([(d("2024-01-08"),)], "signal_date date")
    assert momentum_as_known(marketinfo(spark, rows), schedule, 2).first().pred == pytest.approx(15 / 5 - 1)


def test_odd_tables_match_reference_sql(spark, data_dir):
    folder = str(data_dir / "odd")
    same_rows(baskets.point_in_time_baskets(spark, folder), folder, baskets.POINT_IN_TIME_BASKETS_SQL)
