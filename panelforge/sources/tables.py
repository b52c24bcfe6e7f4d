"""The market tables and their declared layouts.

A *folder* holds one Parquet dataset per table, named ``<table>.parquet``:

* ``marketinfo``     - vendor source of daily bars, several versions per key (``UPDATE_TIME``).
* ``bar_history``    - the stored history file as read from text (``DT`` is a string).
* ``stock_pool``     - codes the refresh fetches, with their investment style.
* ``trade_calendar`` - every calendar day with an ``IS_OPEN`` flag.
* ``bar_feed``       - change messages (upserts and deletes) of the source bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRICE = T.DecimalType(12, 2)
AMOUNT = T.DecimalType(20, 2)

MARKETINFO_SCHEMA = T.StructType([
    T.StructField("DT", T.DateType()),
    T.StructField("TRADE_CODE", T.StringType()),
    T.StructField("SEC_NAME", T.StringType()),
    T.StructField("OPEN", PRICE),
    T.StructField("HIGH", PRICE),
    T.StructField("LOW", PRICE),
    T.StructField("CLOSE", PRICE),
    T.StructField("PREV_CLOSE", PRICE),
    T.StructField("VOLUME", T.LongType()),
    T.StructField("AMOUNT", AMOUNT),
    T.StructField("PCT_CHG", T.DoubleType()),
    T.StructField("TURN", T.DoubleType()),
    T.StructField("ADJ_FACTOR", T.DoubleType()),
    T.StructField("TRADE_STATUS", T.StringType()),
    T.StructField("IS_ST", T.BooleanType()),
    T.StructField("UPDATE_TIME", T.TimestampNTZType()),
])
MARKETINFO_COLUMNS = [f.name for f in MARKETINFO_SCHEMA.fields]

HISTORY_TEXT_SCHEMA = T.StructType([
    T.StructField("DT", T.StringType()),
    T.StructField("TRADE_CODE", T.StringType()),
    T.StructField("SEC_NAME", T.StringType()),
    T.StructField("OPEN", T.DoubleType()),
    T.StructField("HIGH", T.DoubleType()),
    T.StructField("LOW", T.DoubleType()),
    T.StructField("CLOSE", T.DoubleType()),
    T.StructField("PREV_CLOSE", T.DoubleType()),
    T.StructField("VOLUME", T.DoubleType()),
    T.StructField("AMOUNT", T.DoubleType()),
    T.StructField("PCT_CHG", T.DoubleType()),
    T.StructField("TRADE_STATUS", T.StringType()),
    T.StructField("IS_ST", T.BooleanType()),
])

HISTORY_SCHEMA = T.StructType([f for f in MARKETINFO_SCHEMA.fields
                               if f.name not in ("TURN", "ADJ_FACTOR", "UPDATE_TIME")])
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

POOL_SCHEMA = T.StructType([
    T.StructField("TRADE_CODE", T.StringType()),
    T.StructField("STYLE", T.StringType()),
])

CALENDAR_SCHEMA = T.StructType([
    T.StructField("CAL_DATE", T.DateType()),
    T.StructField("IS_OPEN", T.BooleanType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("MSG_ID", T.LongType()),
    T.StructField("BATCH_ID", T.LongType()),
    T.StructField("OP", T.StringType()),
    T.StructField("COMMIT_TS", T.TimestampNTZType()),
    T.StructField("DT", T.DateType()),
    T.StructField("TRADE_CODE", T.StringType()),
    T.StructField("OPEN", PRICE),
    T.StructField("HIGH", PRICE),
    T.StructField("LOW", PRICE),
    T.StructField("CLOSE", PRICE),
    T.StructField("PREV_CLOSE", PRICE),
    T.StructField("VOLUME", T.LongType()),
    T.StructField("AMOUNT", AMOUNT),
    T.StructField("IS_ST", T.BooleanType()),
])
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

SCHEMAS = {
    "marketinfo": MARKETINFO_SCHEMA,
    "bar_history": HISTORY_TEXT_SCHEMA,
    "stock_pool": POOL_SCHEMA,
    "trade_calendar": CALENDAR_SCHEMA,
    "bar_feed": FEED_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema, so no file is sampled for inference."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def marketinfo(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "marketinfo")


def bar_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bar_history")


def stock_pool(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_pool")


def trade_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trade_calendar")


def bar_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bar_feed")
