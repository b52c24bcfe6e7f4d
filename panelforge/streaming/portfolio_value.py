"""The portfolio's value through the session, in five-minute steps, as the change feed arrives.

State is kept per session: for each stock held, its latest message in each slot. That is at most a
basket of stocks times the slots of a day, however busy the feed is. When a message arrives late,
its slot and all later ones of that session are given out again; the newest row of a slot counts.
As "latest commit wins" doesn't depend on the order of delivery, neither does the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from panelforge.operators import feed as fd
from panelforge.operators.versions import keep_latest
from panelforge.streaming import epochs

SLOT_MINUTES = 5

_STATE = "codes array<string>, slots array<int>, commits array<long>, messages array<long>, gains array<double>"
_VALUES = "DT date, slot int, priced long, day_return double, nav double"
VALUE_SCHEMA = T.StructType([
    T.StructField("DT", T.DateType()),
    T.StructField("slot_start", T.TimestampNTZType()),
    T.StructField("priced", T.LongType()),
    T.StructField("day_return", T.DoubleType()),
    T.StructField("nav", T.DoubleType()),
])


def held_messages(feed: DataFrame, shares: DataFrame) -> DataFrame:
    """Messages of held stocks committed on their own session, with what the stock then adds to the day's return.

    ``gain`` is null if the message gives no price: a delete, or one without a positive price and reference price.
    """
    priced = (F.col("OP") == "U") & (F.col("CLOSE") > 0) & (F.col("PREV_CLOSE") > 0)
    since_midnight = F.timestamp_diff("MICROSECOND", F.col("DT").cast("timestamp_ntz"), F.col("COMMIT_TS"))
    move = F.try_divide(F.col("CLOSE").cast("double"), F.col("PREV_CLOSE").cast("double")) - 1
    return fd.normalized(feed).where(F.to_date("COMMIT_TS") == F.col("DT")).join(shares, ["DT", "TRADE_CODE"]).select(
        "DT", "TRADE_CODE", "MSG_ID", since_midnight.alias("committed"),
        F.floor(since_midnight / (SLOT_MINUTES * 60_000_000)).cast("int").alias("slot"), F.when(priced, F.col("share") * move).alias("gain"), "nav")


def _session_values(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    latest = {(c, s): (at, m, g) for c, s, at, m, g in zip(*state.get, strict=True)} if state.exists else {}
    changed, nav = None, 0.0
    for rows in batches:
        newest = rows.sort_values(["committed", "MSG_ID"]).drop_duplicates(["TRADE_CODE", "slot"], keep="last")
        for code, slot, *found in newest[["TRADE_CODE", "slot", "committed", "MSG_ID", "gain"]].itertuples(index=False):
            if (code, slot) not in latest or latest[code, slot][:2] < tuple(found[:2]):
                latest[code, slot] = (int(found[0]), int(found[1]), None if pd.isna(found[2]) else float(found[2]))
                changed = slot if changed is None else min(changed, slot)
        nav = float(rows["nav"].iloc[0]) if len(rows) else nav
    if changed is None:
        return
    ordered = sorted(latest, key=lambda k: (k[1], k[0]))
    state.update(tuple(map(list, zip(*((c, int(s), *latest[c, s]) for c, s in ordered), strict=True))))
    gains, values = {}, {}
    for code, slot in ordered:
        gains[code] = latest[code, slot][2]
        # Always added up in the order of codes, so that every delivery order gives the same last digit.
        known = [gains[c] for c in sorted(gains) if gains[c] is not None]
        values[slot] = (key[0], slot, len(known), float(sum(known)), nav * (1 + sum(known)))
    yield pd.DataFrame([v for slot, v in values.items() if slot >= changed], columns=["DT", "slot", "priced", "day_return", "nav"])


def _newest(values: DataFrame) -> DataFrame:
    return keep_latest(values, ["DT", "slot_start"], ["published"])


def start(stream: DataFrame, shares: DataFrame, log: str, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Follow ``shares(DT, TRADE_CODE, share, nav)`` over a stream of feed rows; values go to ``log``.

    Shares are known the evening before, so restart the query from its checkpoint with the next session's.
    """
    values = held_messages(stream, shares).groupBy("DT").applyInPandasWithState(
        _session_values, _VALUES, _STATE, "update", GroupStateTimeout.NoTimeout)
    start_of_slot = F.col("DT").cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("slot") * SLOT_MINUTES)
    timed = values.select("DT", start_of_slot.alias("slot_start"), "priced", "day_return", "nav")
    writer = timed.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return epochs.start(writer, lambda rows, batch: epochs.publish(rows, log, batch, fold=_newest), available_now, processing_time)


def values(spark: SparkSession, log: str) -> DataFrame:
    """``DT, slot_start, priced, day_return, nav``: the newest value of each slot given out so far."""
    return _newest(epochs.read_log(spark, log, VALUE_SCHEMA)).select(*VALUE_SCHEMA.names)
