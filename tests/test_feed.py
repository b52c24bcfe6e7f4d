"""Change-feed semantics on hand-built messages, and the JDBC delta predicates."""

from __future__ import annotations

import datetime as dt

from rows import d, feed, feed_row

from panelforge.operators import feed as fd
from panelforge.sources.jdbc import date_slices, delta_predicates
from panelforge.streaming import alerts, intraday
from panelforge.streaming import refresh as stream_refresh


def _messages(spark):
    rows = [
        feed_row(1, 202401021000, "U", "2024-01-02 09:35:00", "2024-01-02", "600000.SH", 10.0, 10.0, 100),
        feed_row(1, 202401021000, "U", "2024-01-02 09:35:00", "2024-01-02", "600000.SH", 10.0, 10.0, 100),
        feed_row(2, 202401021005, "U", "2024-01-02 10:01:00", "2024-01-02", "600000.sh ", 10.5, 10.0, 200),
        # A late message with an older commit time must not overwrite the newer version.
        feed_row(3, 202401021100, "U", "2024-01-02 09:50:00", "2024-01-02", "600000.SH", 10.2, 10.0, 150),
        feed_row(4, 202401021010, "U", "2024-01-02 10:06:00", "2024-01-02", "000001.SZ", 5.0, 5.0, 10),
        feed_row(5, 202401021015, "D", "2024-01-02 10:11:00", "2024-01-02", "000001.SZ"),
        feed_row(6, 202401021500, "U", "2024-01-02 14:55:00", "2024-01-02", "600000.SH", 11.0, 10.0, 900),
    ]
    return feed(spark, rows)


def test_replays_collapse_and_dedup_is_idempotent(spark):
    msgs = _messages(spark)
    once = fd.dedup_replays(msgs)
    assert once.count() == 6
    assert sorted(map(tuple, fd.dedup_replays(once).collect())) == sorted(map(tuple, once.collect()))


def test_latest_commit_wins_and_deletes_remove_keys(spark):
    table = {(r.DT, r.TRADE_CODE): r for r in stream_refresh.table_from_batch(_messages(spark)).collect()}
    assert set(table) == {(d("2024-01-02"), "600000.SH")}
    assert float(table[(d("2024-01-02"), "600000.SH")].CLOSE) == 11.0
    before = {r.TRADE_CODE: float(r.CLOSE) for r in fd.state_as_of(_messages(spark), dt.datetime(2024, 1, 2, 10, 7)).collect()}
    assert before == {"600000.SH": 10.5, "000001.SZ": 5.0}


def test_alert_is_the_first_hit_in_delivery_order(spark):
    got = alerts.alerts_batch(_messages(spark)).collect()
    assert len(got) == 1 and got[0].batch == 202401021500 and float(got[0].limit_price) == 11.0


def test_cutoff_snapshot_and_late_messages(spark):
    cut = {r.TRADE_CODE: r for r in fd.at_cutoff(_messages(spark), "14:50:00").collect()}
    assert set(cut) == {"600000.SH"} and float(cut["600000.SH"].last_price) == 10.5
    assert cut["600000.SH"].at_limit is False
    bars = {r.window_start: r for r in intraday.five_minute_bars(_messages(spark)).collect()
            if r.TRADE_CODE == "600000.SH"}
    # The message committed at 09:50 arrived in the 11:00 slot, more than 30 minutes late.
    assert sorted(bars) == [dt.datetime(2024, 1, 2, 9, 35), dt.datetime(2024, 1, 2, 10, 0),
                            dt.datetime(2024, 1, 2, 14, 55)]
    assert bars[dt.datetime(2024, 1, 2, 9, 35)].messages == 1


def test_delivery_lag_counts_copies_and_late_messages(spark):
    lag = {r.BATCH_ID: r for r in fd.delivery_lag(_messages(spark)).collect()}
    assert (lag[202401021000].rows, lag[202401021000].messages, lag[202401021000].copies) == (2, 1, 1)
    assert lag[202401021100].late == 1
    assert lag[202401021100].max_lag_s == 75 * 60


def test_jdbc_predicates_cover_the_range_once():
    slices = date_slices(dt.date(2024, 1, 1), dt.date(2024, 1, 31), 4)
    assert slices[0][0] == dt.date(2024, 1, 1) and slices[-1][1] == dt.date(2024, 1, 31)
    assert all((b[0] - a[1]).days == 1 for a, b in zip(slices, slices[1:]))
    preds = delta_predicates(dt.date(2024, 1, 5), dt.date(2024, 1, 9), ["000001.SZ", "O'X"], 2)
    assert preds[0].startswith("DT >= '2024-01-06'") and "'O''X'" in preds[0]
    assert delta_predicates(dt.date(2024, 1, 9), dt.date(2024, 1, 9), ["A"]) == []
