"""Period sets that move on with the days, without reading old logs again.

For every device and item the store keeps the last day on which the device had the
item. A new day only adds its own daily sets, as a layer beside what is stored; what the
window has left behind is recognised by its last day. The result equals a full build
over the window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from likewise.sources.smalltable import SmallTable

_STATE = "family string, device_id string, entries array<struct<item:string,last_day:date>>"
_POINTER = T.StructType(
    [T.StructField("till_day", T.DateType()), T.StructField("valid", T.IntegerType()), T.StructField("layers", T.IntegerType())]
)
# Layers that are read together before a move folds them into one.
MAX_LAYERS = 8


def _entries(daily: Mapping[str, DataFrame]) -> DataFrame:
    """Daily sets with each item's day; an empty set gives one entry without an item."""
    parts = []
    for family, sets in daily.items():
        items = F.coalesce(F.col("items").cast("array<string>"), F.array().cast("array<string>"))
        items = F.when(F.size(items) > 0, items).otherwise(F.array(F.lit(None).cast("string")))
        parts.append(
            sets.select(
                F.lit(family).alias("family"),
                "device_id",
                "day",
                F.arrays_zip(items.alias("item"), F.array_repeat("day", F.size(items)).alias("last_day"))
                .cast("array<struct<item:string,last_day:date>>")
                .alias("entries"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


class PeriodStore:
    """Sets over the last ``num_days`` calendar days, stored under ``root`` between moves.

    A move adds a layer. When there are ``MAX_LAYERS``, it folds them into the first layer
    of the other of two copies instead. A pointer names the valid copy and its layers,
    so a move that dies half-way changes nothing and can be repeated.
    """

    def __init__(self, spark: SparkSession, root: str, num_days: int):
        self.spark, self.root, self.num_days = spark, root.rstrip("/"), num_days
        self._pointer = SmallTable(spark, f"{self.root}/_layers", _POINTER)

    def _current(self) -> tuple[dt.date | None, int, int]:
        rows = self._pointer.rows()
        return (rows[0].till_day, rows[0].valid, rows[0].layers) if rows else (None, 1, 0)

    @property
    def till_day(self) -> dt.date | None:
        """The last day of the window, or None before the first move."""
        return self._current()[0]

    def _layer(self, copy: int, layer: int) -> str:
        return f"{self.root}/sets/copy={copy}/layer={layer}"

    def _state(self) -> DataFrame:
        _, copy, layers = self._current()
        if not layers:
            return self.spark.createDataFrame([], _STATE)
        return self.spark.read.schema(_STATE).parquet(*[self._layer(copy, n) for n in range(layers)])

    def _merged(self, rows: DataFrame, till_day: dt.date) -> DataFrame:
        """One row per device with a day in the window: its items there, ascending, each with its last day."""
        first = F.lit(till_day - dt.timedelta(days=self.num_days - 1))
        kept = F.filter("entries", lambda e: e["last_day"].between(first, F.lit(till_day)))
        grouped = (
            rows.select("family", "device_id", kept.alias("entries"))
            .where(F.size("entries") > 0)
            .groupBy("family", "device_id")
            .agg(F.array_sort(F.flatten(F.collect_list("entries"))).alias("entries"))
        )
        # Of an item's entries the last one has its last day.
        last = F.filter("entries", lambda e, i: ~F.get("entries", i + 1)["item"].eqNullSafe(e["item"]) | (i + 1 == F.size("entries")))
        return grouped.select("family", "device_id", last.alias("entries"))

    def move(self, daily: Mapping[str, DataFrame], till_day: dt.date) -> None:
        """Take in daily sets and let the window end on ``till_day``.

        ``daily`` maps a family to its sets (``device_id, day, items``) of the new
        days; a new store takes the whole first window. A day without logs still
        moves the window. Days that come late are taken in too, if the window covers them,
        and never move it back. Repeating a move changes nothing.
        """
        last, copy, layers = self._current()
        till_day = max(till_day, last or till_day)
        first = till_day - dt.timedelta(days=self.num_days - 1)
        new = _entries(daily).where(F.col("day").between(F.lit(first), F.lit(till_day))).drop("day")
        if 0 < layers < MAX_LAYERS:
            layer = layers
        else:
            new, copy, layer = self._merged(self._state().unionByName(new), till_day), 1 - copy, 0
        new.write.mode("overwrite").parquet(self._layer(copy, layer))
        self._pointer.replace([(till_day, copy, layer + 1)])

    def read(self) -> DataFrame:
        """``family, device_id, items``: each item with its last day, ascending by item.

        A device whose sets are all empty stays, without items.
        """
        items = F.filter("entries", lambda e: e["item"].isNotNull()).alias("items")
        return self._merged(self._state(), self.till_day or dt.date.max).select("family", "device_id", items)
