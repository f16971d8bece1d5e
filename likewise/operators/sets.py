"""Daily and period set aggregation for the three feature families.

Apps are sets of bigint hashes, places and models sets of strings. A daily set
is keyed by device and day, a period set by device alone. Every set is an
ascending, distinct array, so merging is associative, commutative and
idempotent: period sets from daily sets equal period sets straight from rows.
Daily sets come placed by day, as a day-partitioned store writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.functions.sets import collect_sets, merge_sets, place_by_day

NULL_TOKEN = "null"
_DAY_KEYS = ["device_id", "day", "_place"]


def _model_tokens(model_rows: DataFrame) -> DataFrame:
    """Model rows with a null model as the token 'null'."""
    return model_rows.withColumn("model", F.coalesce("model", F.lit(NULL_TOKEN)))


def daily_app_sets(app_rows: DataFrame) -> DataFrame:
    """``device_id, day, items``: union of a device's app items per day, all sources."""
    placed = place_by_day(app_rows.select("device_id", "day", "items"))
    return merge_sets(placed, _DAY_KEYS, placed=True).drop("_place")


def daily_aoi_sets(aoi_rows: DataFrame) -> DataFrame:
    """``device_id, day, items``: distinct non-null labels; empty if only null labels."""
    return collect_sets(place_by_day(aoi_rows.select("device_id", "day", "label")), _DAY_KEYS, "label").drop("_place")


def daily_model_sets(model_rows: DataFrame) -> DataFrame:
    """``device_id, day, items``: distinct models, a null model being the token 'null'."""
    placed = place_by_day(_model_tokens(model_rows).select("device_id", "day", "model"))
    return collect_sets(placed, _DAY_KEYS, "model").drop("_place")


def period_sets(daily: DataFrame) -> DataFrame:
    """``device_id, items``: union of a device's daily sets; empty sets keep the device."""
    return merge_sets(daily.select("device_id", "items"), ["device_id"])


def period_app_sets(app_rows: DataFrame) -> DataFrame:
    """Period app sets from extracted rows, merged by day first: a device has far fewer days than rows."""
    return period_sets(daily_app_sets(app_rows))


def period_aoi_sets(aoi_rows: DataFrame) -> DataFrame:
    """Period label sets straight from extracted rows; only-null devices stay, empty."""
    return collect_sets(aoi_rows, ["device_id"], "label")


def period_model_sets(model_rows: DataFrame) -> DataFrame:
    """Period model sets straight from extracted rows; 'null' stays beside real names."""
    return collect_sets(_model_tokens(model_rows), ["device_id"], "model")


def merge_set_tables(a: DataFrame, b: DataFrame) -> DataFrame:
    """Key-wise union of two set tables; keys found on either side stay."""
    return merge_sets(a.select("device_id", "items").unionByName(b.select("device_id", "items")), ["device_id"])
