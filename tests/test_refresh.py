"""History import, the incremental refresh rules and the file exports on hand-built tables."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from rows import calendar, marketinfo
from panelforge.sources import tables
from panelforge.sources.snapshots import single_csv
from panelforge.sources.tables import HISTORY_TEXT_SCHEMA

HIST_COLS = [f.name for f in HISTORY_TEXT_SCHEMA.fields]


def hist_row(day, code, close, volume=1000.0):
    return (day, code, "NAME", close, close, close, close, close, volume, close * volume, 0.0, "TRADING", False)


def write_folder(spark, root, source_rows, history_rows, pool_codes):
    folder = str(root)
    marketinfo(spark, source_rows).write.parquet(tables.table_path(folder, "marketinfo"))
    spark.createDataFrame(history_rows, HISTORY_TEXT_SCHEMA).write.parquet(tables.table_path(folder, "bar_history"))
    spark.createDataFrame([(c, "growth") for c in pool_codes], "TRADE_CODE string, STYLE string") \
        .write.parquet(tables.table_path(folder, "stock_pool"))
    calendar(spark, "2024-01-01", "2024-01-31").write.parquet(tables.table_path(folder, "trade_calendar"))
    return folder


def test_single_csv_replaces_the_file_whole(spark, tmp_path):
    target = str(tmp_path / "basket.csv")
    single_csv(spark.createDataFrame([("A", 1.0)], "code string, w double"), target)
    single_csv(spark.createDataFrame([("B", 0.5), ("C", 0.5)], "code string, w double"), target)
    back = spark.read.option("header", "true").schema("code string, w double").csv(target).collect()
    assert sorted(r.code for r in back) == ["B", "C"]
    # Only the file (and the local file system's checksum beside it) remains: no staging folder.
    assert [p.name for p in tmp_path.iterdir() if not p.name.startswith(".")] == ["basket.csv"]
