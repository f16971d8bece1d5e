"""Day windows over daily logs, and day alignment across several logs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from likewise.sources.tables import DEVICE_SOURCES, day_folders


def as_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def window_bounds(till_day: str | dt.date, num_days: int) -> tuple[dt.date, dt.date]:
    """First and last day of the ``num_days`` calendar days ending on ``till_day``.

    Calendar days, weekends included, both ends inclusive.
    """
    if num_days < 1:
        raise ValueError("num_days must be at least 1")
    end = as_date(till_day)
    return end - dt.timedelta(days=num_days - 1), end


def in_window(till_day: str | dt.date, num_days: int, day_col: str = "day") -> Column:
    """Predicate on a date column; literal bounds, so it reaches the Parquet scan."""
    lo, hi = window_bounds(till_day, num_days)
    return F.col(day_col).between(F.lit(lo), F.lit(hi))


def scan_day_window(log: DataFrame, till_day: str | dt.date, num_days: int) -> DataFrame:
    """Rows of a daily log whose day lies in the window; absent days add nothing."""
    return log.where(in_window(till_day, num_days))


def number_days(days: DataFrame) -> DataFrame:
    """Number distinct days 1, 2, ... oldest first, with no gap for absent days.

    The input holds at most one row per day of a window, so the un-partitioned
    window below ranks a handful of rows.
    """
    return days.select(
        "day", F.row_number().over(Window.orderBy("day")).cast("int").alias("day_index")
    )


def present_days(log: DataFrame, till_day, num_days: int) -> DataFrame:
    """Distinct days of the window on which ``log`` has at least one row."""
    return scan_day_window(log, till_day, num_days).select("day").distinct()


def aligned_days(
    device_log: DataFrame,
    location_log: DataFrame,
    till_day,
    num_days: int,
    sources: Sequence[str] = DEVICE_SOURCES,
) -> DataFrame:
    """Days of the window present in every device-log source and the location log.

    Days are matched by date, so a gap in one source removes only that day.
    Returns ``day`` and ``day_index`` (1 for the oldest kept day).
    """
    wanted = sorted(set(sources))
    dev = (
        scan_day_window(device_log, till_day, num_days)
        .where(F.col("source").isin(wanted))
        .select("day", "source")
        .distinct()
        .groupBy("day")
        .agg(F.count("*").alias("_sources"))
        .where(F.col("_sources") == len(wanted))
        .select("day")
    )
    loc = present_days(location_log, till_day, num_days)
    return number_days(dev.join(loc, "day", "left_semi"))


def keep_days(log: DataFrame, days: DataFrame | Sequence[dt.date]) -> DataFrame:
    """Rows of ``log`` on the given days.

    ``days`` is a list of dates or a small ``day`` table; either holds at most
    one entry per day of a window. A list becomes an IN predicate that
    reaches the scan (static partition pruning on a day-partitioned dataset);
    a table is broadcast into a semi join.
    """
    if isinstance(days, DataFrame):
        return log.join(F.broadcast(days.select("day")), "day", "left_semi")
    return log.where(F.col("day").isin(list(days)))


def day_list(days: DataFrame) -> list[dt.date]:
    """The dates of a small ``day`` table, oldest first (at most one per window day)."""
    return [r.day for r in days.select("day").orderBy("day").collect()]


def union_sources(
    device_log: DataFrame, till_day, num_days: int, sources: Sequence[str] = DEVICE_SOURCES
) -> DataFrame:
    """The rows of all given sources in the window, read in one scan; repeated rows stay."""
    return scan_day_window(device_log, till_day, num_days).where(F.col("source").isin(list(sources)))


def latest_day(log: DataFrame) -> dt.date:
    """Most recent day present in a daily log (a one-value aggregate)."""
    return log.agg(F.max("day")).first()[0]


def latest_logged_day(spark: SparkSession, path: str, log: DataFrame) -> dt.date:
    """Most recent day of the log at ``path``: from its folders' names, or else from the rows of ``log``."""
    return max(day_folders(spark, path), default=None) or latest_day(log)


def earliest_day(log: DataFrame) -> dt.date:
    """Oldest day present in a daily log (a one-value aggregate)."""
    return log.agg(F.min("day")).first()[0]


def weekday_window(till_day: str | dt.date, num_days: int) -> list[dt.date]:
    """The last ``num_days`` weekdays (Monday to Friday) up to ``till_day``, oldest first.

    A business-day window: weekends are skipped, so the window spans more
    calendar days than it counts.
    """
    if num_days < 1:
        raise ValueError("num_days must be at least 1")
    day, out = as_date(till_day), []
    while len(out) < num_days:
        if day.weekday() < 5:
            out.append(day)
        day -= dt.timedelta(days=1)
    return out[::-1]
