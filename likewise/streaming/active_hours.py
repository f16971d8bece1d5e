"""Active clock hours per device, app and event day from streaming ad events.

Ad events are filed by arrival (``day``/``hour`` directories) and may arrive
late. An event is accepted when its ``receiveTime`` is no earlier than
``allowance_hours`` before the start of the directory hour it was filed in;
older events are dropped as too late. The rule depends only on the row, so
the result does not depend on batch boundaries. Hours of accepted events
are kept per (event day, device, app) as partial sets merged on read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from likewise import schemas
from likewise.operators.extract import MS_PER_DAY, MS_PER_HOUR, day_start_ms, utc_hour
from likewise.streaming.daily_sets import _start, file_stream
from likewise.streaming.sinks import PartialSetSink, day_partial, partial_schema

KEYS = ["event_day", "device_id", "app_name"]
KEY_TYPES = [("event_day", T.DateType()), ("device_id", T.StringType()), ("app_name", T.StringType())]


def hour_sink(spark: SparkSession, path: str) -> PartialSetSink:
    return PartialSetSink(spark, path, KEYS, partial_schema(KEY_TYPES, T.IntegerType()))


def accepted(allowance_hours: int) -> Column:
    """True for events recent enough relative to their arrival directory hour."""
    filed = day_start_ms(F.col("day")) + F.col("hour").cast("bigint") * F.lit(MS_PER_HOUR)
    return F.col("receiveTime") >= filed - F.lit(allowance_hours * MS_PER_HOUR)


def event_hours(events: DataFrame, allowance_hours: int = 48) -> DataFrame:
    """``event_day, device_id, app_name, hour`` of accepted events with a device id."""
    return events.where(F.col("tdid").isNotNull() & accepted(allowance_hours)).select(
        F.date_from_unix_date(F.floor(F.col("receiveTime") / F.lit(MS_PER_DAY)).cast("int")).alias("event_day"),
        F.col("tdid").alias("device_id"),
        F.col("app.appName").alias("app_name"),
        utc_hour(F.col("receiveTime")).alias("hour"),
    )


def start_active_hours(
    spark: SparkSession,
    source: str,
    sink_path: str,
    checkpoint: str,
    allowance_hours: int = 48,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Track active hours as hourly ad-event directories arrive."""
    sink = hour_sink(spark, sink_path)
    events = file_stream(spark, schemas.AD_EVENTS, source, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(day_partial(event_hours(batch, allowance_hours), KEYS, "hour"), batch_id)

    return _start(events, handle, checkpoint, available_now, "active_hours")


def read_active_hours(spark: SparkSession, sink_path: str) -> DataFrame:
    """``event_day, device_id, app_name, hours``: sorted distinct UTC hours."""
    return hour_sink(spark, sink_path).read().select(*KEYS, F.col("items").alias("hours"))
