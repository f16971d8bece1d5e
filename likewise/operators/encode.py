"""Dictionary encoding of period sets into integer features, and assembly.

All families share one index space. Each encoder explodes a device's set,
joins the dictionary (broadcast when its size is proven small), explodes the
matched feature lists and collects them back per device. When the sets come
straight from the period aggregation, Spark keeps their device partitioning
through the explode and the broadcast join, so re-collecting needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.operators.joins import lookup_join
from likewise.operators.sets import NULL_TOKEN


def _encode(
    sets: DataFrame, dictionary: DataFrame, keep_all: bool, lookup=None, small_fits: bool | None = None
) -> DataFrame:
    keys = lookup if lookup is not None else F.col("items")
    exploded = sets.select("device_id", F.explode_outer(keys).alias("key"))
    how = "left" if keep_all else "inner"
    joined = lookup_join(exploded, dictionary.select("key", "features"), "key", how, small_fits=small_fits)
    feats = joined.select("device_id", F.explode_outer("features").alias("f"))
    out = feats.groupBy("device_id").agg(F.array_sort(F.collect_set("f")).alias("features"))
    return out if keep_all else out.where(F.size("features") > 0)


def encode_app_tags(app_sets: DataFrame, tag_dictionary: DataFrame, small_fits: bool | None = None) -> DataFrame:
    """Distinct tags of a device's apps; apps without tags add nothing and
    devices left with no tag are absent."""
    return _encode(app_sets, tag_dictionary, keep_all=False, small_fits=small_fits)


def encode_aois(aoi_sets: DataFrame, aoi_dictionary: DataFrame, small_fits: bool | None = None) -> DataFrame:
    """Indices of a device's labels; an empty set takes the 'null' entry.

    Unknown labels add nothing, so a device may end with an empty list; every
    input device stays.
    """
    lookup = F.when(F.size("items") == 0, F.array(F.lit(NULL_TOKEN))).otherwise(F.col("items"))
    return _encode(aoi_sets, aoi_dictionary, keep_all=True, lookup=lookup, small_fits=small_fits)


def encode_models(model_sets: DataFrame, model_dictionary: DataFrame, small_fits: bool | None = None) -> DataFrame:
    """Tags of a device's models, the token 'null' included; every device stays."""
    return _encode(model_sets, model_dictionary, keep_all=True, small_fits=small_fits)


def encode_top_apps(app_sets: DataFrame, top_app_dictionary: DataFrame) -> DataFrame:
    """Ascending distinct vocabulary indices of a device's apps; devices with
    none are absent."""
    return _encode(app_sets, top_app_dictionary, keep_all=False)


def assemble_features(tags: DataFrame, aois: DataFrame, models: DataFrame) -> DataFrame:
    """One ascending distinct feature list per tagged device.

    The three encodings are stacked and grouped once by device, instead of two
    outer joins: each device has at most three small rows, and devices present
    only in the place or model encodings are dropped after grouping.
    """
    stacked = (
        tags.select("device_id", "features", F.lit(True).alias("_tagged"))
        .unionByName(aois.select("device_id", "features", F.lit(False).alias("_tagged")))
        .unionByName(models.select("device_id", "features", F.lit(False).alias("_tagged")))
    )
    grouped = stacked.groupBy("device_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("features")))).alias("features"),
        F.max("_tagged").alias("_tagged"),
    )
    return grouped.where("_tagged").select("device_id", "features")
