"""The feature build as one lazy DataFrame plan.

Logs of a day window -> aligned days -> extracted rows -> period sets per
family -> dictionary encodings -> one ascending feature list per tagged
device. Catalyst prunes the scans to the columns used and pushes the window
predicate into them; the per-device aggregations partially aggregate before
their shuffles. :mod:`likewise.plans.jobs` runs the same steps with every
stage written out.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likewise.functions.hashing import PACKAGE_HASHES, package_hash
from likewise.operators import encode, extract, sets
from likewise.operators.joins import all_fit_broadcast, lookup_join
from likewise.sources import dictionaries as dicts
from likewise.sources import tables
from likewise.sources.window import (
    aligned_days,
    day_list,
    keep_days,
    latest_day,
    latest_logged_day,
    present_days,
    scan_day_window,
    weekday_window,
)

STANDARD_DAYS = 60


@dataclass
class FeatureSources:
    """The inputs of a feature build: two logs and three dictionaries.

    Dictionaries are parsed ``key, features`` tables.
    """

    device_log: DataFrame
    location_log: DataFrame
    app_tags: DataFrame
    aois: DataFrame
    models: DataFrame
    device_path: str | None = None

    def latest_day(self) -> dt.date:
        """Most recent day of the device log, from its folders' names if its path is known and has any."""
        if self.device_path is None:
            return latest_day(self.device_log)
        return latest_logged_day(self.device_log.sparkSession, self.device_path, self.device_log)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, window: tuple[dt.date, dt.date] | None = None
    ) -> "FeatureSources":
        """Inputs stored as one dataset per table name in ``data_dir``; of the logs, only the days of ``window``."""
        def path(name: str) -> str:
            return tables.table_path(data_dir, name)

        return cls(
            device_log=tables.read_device_log(spark, path("device_log"), window),
            location_log=tables.read_location_log(spark, path("location_log"), window),
            app_tags=dicts.parse_app_tag_dictionary(tables.read_numbered_lines(spark, path("app_tag_dict"))),
            aois=dicts.parse_aoi_dictionary(tables.read_numbered_lines(spark, path("aoi_dict"))),
            models=dicts.parse_model_dictionary(tables.read_numbered_lines(spark, path("model_dict"))),
            device_path=path("device_log"),
        )


def window_days(src: FeatureSources, till_day: dt.date, num_days: int, align: bool = True) -> DataFrame:
    """Days used by a build: those present in every log (``align``) or in any."""
    if align:
        return aligned_days(src.device_log, src.location_log, till_day, num_days)
    any_day = present_days(src.device_log, till_day, num_days).unionByName(
        present_days(src.location_log, till_day, num_days)
    )
    return any_day.distinct()


@dataclass
class PeriodSets:
    apps: DataFrame
    aois: DataFrame
    models: DataFrame


def period_sets(
    src: FeatureSources,
    till_day: dt.date,
    num_days: int,
    align: bool = True,
    hash_fn=package_hash,
    only_days: list[dt.date] | None = None,
) -> PeriodSets:
    """Per-device app, place and model sets over the build's days.

    ``only_days`` restricts the window to the listed days (for example a
    weekday window); alignment across logs still applies within them.
    """
    days = day_list(window_days(src, till_day, num_days, align))
    if only_days is not None:
        keep = set(only_days)
        days = [d for d in days if d in keep]
    dev = keep_days(scan_day_window(src.device_log, till_day, num_days), days)
    loc = keep_days(scan_day_window(src.location_log, till_day, num_days), days)
    return PeriodSets(
        apps=sets.period_app_sets(extract.extract_apps(dev, hash_fn)),
        aois=sets.period_aoi_sets(extract.extract_aois(loc)),
        models=sets.period_model_sets(extract.extract_models(dev)),
    )


def encode_and_assemble(p: PeriodSets, src: FeatureSources) -> DataFrame:
    """Encode the three families and assemble them; the dictionaries' sizes are
    checked together in one job before any is broadcast."""
    tags_fit, aois_fit, models_fit = all_fit_broadcast([src.app_tags, src.aois, src.models])
    return encode.assemble_features(
        encode.encode_app_tags(p.apps, src.app_tags, tags_fit),
        encode.encode_aois(p.aois, src.aois, aois_fit),
        encode.encode_models(p.models, src.models, models_fit),
    )


def feature_table(
    src: FeatureSources,
    till_day: dt.date,
    num_days: int = STANDARD_DAYS,
    align: bool = True,
    hash_fn=package_hash,
    only_days: list[dt.date] | None = None,
) -> DataFrame:
    """``device_id, features``: one ascending distinct list per tagged device."""
    return encode_and_assemble(period_sets(src, till_day, num_days, align, hash_fn, only_days), src)


def weekday_feature_table(
    src: FeatureSources, till_day: dt.date, num_weekdays: int = STANDARD_DAYS, align: bool = True
) -> DataFrame:
    """The feature table over the last ``num_weekdays`` weekdays up to ``till_day``."""
    days = weekday_window(till_day, num_weekdays)
    span = (days[-1] - days[0]).days + 1
    return feature_table(src, days[-1], span, align, only_days=days)


def top_app_feature_table(
    src: FeatureSources, top_apps: DataFrame, till_day: dt.date, num_days: int = STANDARD_DAYS, align: bool = True
) -> DataFrame:
    """Alternative table: a device's apps among a top-app vocabulary, as indices."""
    return encode.encode_top_apps(period_sets(src, till_day, num_days, align).apps, top_apps)


def dictionary_hit_rates(device_log: DataFrame, app_tags: DataFrame, hashes: dict) -> DataFrame:
    """``hash_name, names, hits`` per candidate package hash.

    ``names`` is the number of distinct running package names in the log and
    ``hits`` how many of them the app dictionary knows under that hash. The
    distinct names are computed once; each candidate hashes them and looks
    them up among the dictionary keys (one row per key, so nothing multiplies).
    """
    names = (
        device_log.select(F.explode("seq").alias("p"))
        .select(F.col("p.packageName").alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    keys = app_tags.select("key", F.lit(1).alias("_known"))
    fits = all_fit_broadcast([keys])[0]
    parts = []
    for hash_name, fn in hashes.items():
        hashed = names.select(fn(F.col("name")).alias("key"))
        marked = lookup_join(hashed, keys, "key", "left", small_fits=fits)
        parts.append(
            marked.agg(F.count("*").alias("names"), F.count("_known").alias("hits")).select(
                F.lit(hash_name).alias("hash_name"), "names", "hits"
            )
        )
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    return table


def matching_package_hash(device_log: DataFrame, app_tags: DataFrame, hashes: dict | None = None) -> str:
    """Name of the package hash under which the app dictionary knows most names."""
    rates = dictionary_hit_rates(device_log, app_tags, hashes or PACKAGE_HASHES).collect()  # one row per hash
    return max(rates, key=lambda r: (r.hits, r.hash_name == "md5-60")).hash_name
