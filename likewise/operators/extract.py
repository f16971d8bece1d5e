"""Per-row extraction from the raw logs: apps, models, place labels, ad events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likewise.functions.hashing import package_hash

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
# Log rows whose apps one task lists.
ROWS_PER_TASK = 100_000


def in_small_tasks(rows: DataFrame, log_rows: int) -> DataFrame:
    """Rows taken from a log of ``log_rows`` rows, by ``device_id``, in tasks of about ``ROWS_PER_TASK``.

    For steps that make a row per app and count them by device: the counting needs no
    further shuffle, and what a task holds does not grow with the log or its
    files. Of a device with very many rows it holds one count per distinct app.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-log_rows // ROWS_PER_TASK))
    return rows.repartition(tasks, "device_id")


def _no_null_package() -> Column:
    return F.forall("seq", lambda p: p["packageName"].isNotNull())


def row_app_items(hash_fn=package_hash) -> Column:
    """Ascending distinct union of installed app keys and hashed running packages."""
    hashed = F.transform("seq", lambda p: hash_fn(p["packageName"]))
    return F.array_sort(F.array_union(F.map_keys("apps"), hashed))


def app_row_problem() -> Column:
    """Why app extraction cannot use a device-log row, or null when it can.

    The first reason that applies wins: null id, null seq, a null package name,
    null apps, then no items at all.
    """
    return (
        F.when(F.col("deviceId").isNull(), "null_id")
        .when(F.col("seq").isNull(), "null_seq")
        .when(~_no_null_package(), "null_package")
        .when(F.col("apps").isNull(), "null_apps")
        .when((F.size("apps") == 0) & (F.size("seq") == 0), "empty")
    )


def extract_apps(device_log: DataFrame, hash_fn=package_hash) -> DataFrame:
    """Per usable log row: ``device_id, day, source, items array<bigint>``.

    A row with a null id, seq, apps or package name gives nothing, as does a
    row whose item set is empty. ``hash_fn`` maps package names into the key
    space of ``apps`` and of the app dictionaries.
    """
    # The item set is empty exactly when both apps and seq are, so that cheap
    # test replaces a filter on the hashed items (which the optimizer would
    # otherwise evaluate a second time, below any repartition).
    usable = (
        F.col("deviceId").isNotNull()
        & F.col("seq").isNotNull()
        & F.col("apps").isNotNull()
        & _no_null_package()
        & ((F.size("apps") > 0) | (F.size("seq") > 0))
    )
    return device_log.where(usable).select(
        F.col("deviceId").alias("device_id"), "day", "source", row_app_items(hash_fn).alias("items")
    )


def quarantine_app_rows(device_log: DataFrame) -> DataFrame:
    """Log rows that :func:`extract_apps` drops, with the reason."""
    return (
        device_log.select("deviceId", "day", "source", app_row_problem().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def clean_model(model: Column) -> Column:
    """Trimmed handset model; null, or empty after trimming, becomes null."""
    t = F.trim(model)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def extract_models(device_log: DataFrame) -> DataFrame:
    """Per log row with an id: ``device_id, day, source, model`` (model may be null)."""
    return device_log.where(F.col("deviceId").isNotNull()).select(
        F.col("deviceId").alias("device_id"),
        "day",
        "source",
        clean_model(F.col("info.model")).alias("model"),
    )


def clean_label(label: Column) -> Column:
    """Place label kept exactly, except that null, '' and the text 'null' are null."""
    return F.when(label.isin("", "null"), F.lit(None).cast("string")).otherwise(label)


def extract_aois(location_log: DataFrame) -> DataFrame:
    """Per location row with an id: ``device_id, day, label`` (null labels kept)."""
    return location_log.where(F.col("tdid").isNotNull()).select(
        F.col("tdid").alias("device_id"), "day", clean_label(F.col("aoiLabel")).alias("label")
    )


def day_start_ms(day: Column) -> Column:
    """Epoch milliseconds of 00:00 UTC of a date (independent of the session zone)."""
    return F.unix_date(day).cast("bigint") * F.lit(MS_PER_DAY)


def extract_ad_events(ad_events: DataFrame, days: list | None = None) -> DataFrame:
    """Events that happened on their directory day: ``day, device_id, app_name, event_time``.

    Each directory day D keeps the rows of its hour directories whose
    ``receiveTime`` lies in [D 00:00, D+1 00:00) UTC, half-open; late rows filed
    under a later day and rows with an early clock are dropped, as are rows
    without a device id. A missing app or app name is the app null.

    ``days`` restricts the job to those directory days: their folders are
    pruned and literal ``receiveTime`` bounds reach the Parquet scan, so row
    groups outside the days' time span are skipped.
    """
    if days:
        first, last = min(days), max(days)
        lo = (first - dt.date(1970, 1, 1)).days * MS_PER_DAY
        hi = ((last - dt.date(1970, 1, 1)).days + 1) * MS_PER_DAY
        ad_events = ad_events.where(
            F.col("day").isin(list(days)) & (F.col("receiveTime") >= F.lit(lo)) & (F.col("receiveTime") < F.lit(hi))
        )
    start = day_start_ms(F.col("day"))
    return ad_events.where(
        F.col("tdid").isNotNull()
        & (F.col("receiveTime") >= start)
        & (F.col("receiveTime") < start + F.lit(MS_PER_DAY))
    ).select(
        "day",
        F.col("tdid").alias("device_id"),
        F.col("app.appName").alias("app_name"),
        F.timestamp_millis("receiveTime").alias("event_time"),
        "receiveTime",
    )


def utc_hour(epoch_ms: Column) -> Column:
    """Clock hour 0-23 in UTC of an epoch-millisecond instant."""
    return F.floor(F.pmod(epoch_ms, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")
