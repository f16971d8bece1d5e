"""Ready-made reports over a folder of input tables.

Each function takes a session and a folder holding one dataset per table
(``device_log``, ``location_log``, ``ad_events``, ``device_registry``,
``raw_identifiers``, ``mac_prefixes``, ``seed_list`` and the dictionaries
``app_tag_dict``, ``top_app_dict``, ``aoi_dict``, ``model_dict``,
``model_weights`` as numbered lines) and returns a DataFrame. Reports over a
window take its last day ``till_day`` (default: the latest of the device log) and its
length ``num_days``; of logs in day folders, only the window's are opened. Functions whose job writes files write them under a new
folder below the session's checkpoint folder and return what was read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likewise.config import checkpoint_root, run_dir
from likewise.operators import activity as act
from likewise.operators import extract, scoring, seeds, sets, stats, training
from likewise.operators.joins import lookup_join
from likewise.operators import encode as enc
from likewise.plans import jobs
from likewise.functions.hashing import PACKAGE_HASHES
from likewise.plans.feature_build import (
    STANDARD_DAYS,
    FeatureSources,
    feature_table,
    matching_package_hash,
    top_app_feature_table,
    weekday_feature_table,
)
from likewise.sources import dictionaries as dicts
from likewise.sources import tables, textio
from likewise.sources.store import DailyStore
from likewise.sources import window as win

TOP_K = 1000
SAMPLE_PROPORTION = 0.1
SAMPLE_SALT = "s1"
Day = dt.date | None


# --- inputs -----------------------------------------------------------------


def _path(data_dir: str, name: str) -> str:
    return tables.table_path(data_dir, name)


def _window(till_day: Day, num_days: int | None) -> tuple[dt.date, dt.date] | None:
    return win.window_bounds(till_day, num_days) if till_day and num_days else None


def _device_log(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int | None = None) -> DataFrame:
    return tables.read_device_log(spark, _path(data_dir, "device_log"), _window(till_day, num_days))


def _location_log(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int | None = None) -> DataFrame:
    return tables.read_location_log(spark, _path(data_dir, "location_log"), _window(till_day, num_days))


def _sources(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int | None = None) -> FeatureSources:
    return FeatureSources.from_folder(spark, data_dir, _window(till_day, num_days))


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables.read_numbered_lines(spark, _path(data_dir, name))


def _values(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables.read_value_table(spark, _path(data_dir, name))


def _till(spark: SparkSession, data_dir: str) -> dt.date:
    """The window's last day: the latest day of the device log."""
    return win.latest_logged_day(spark, _path(data_dir, "device_log"), _device_log(spark, data_dir))


def _weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return dicts.parse_model_weights(_lines(spark, data_dir, "model_weights"))


def standard_feature_table(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Feature table over the standard window with days aligned across logs."""
    till_day = till_day or _till(spark, data_dir)
    src = _sources(spark, data_dir, till_day, num_days)
    return feature_table(src, till_day, num_days)


def stored_feature_table(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """The standard feature table computed once and checkpointed.

    For reports that read the table several times: later reads come from the
    checkpoint in the shared checkpoint folder instead of recomputing it from
    the raw logs, and the lineage back to the logs is cut.
    """
    checkpoint_root(spark)
    return standard_feature_table(spark, data_dir, till_day, num_days).checkpoint(eager=True)


def _window_rows(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> tuple[DataFrame, DataFrame]:
    till_day = till_day or _till(spark, data_dir)
    dev = win.scan_day_window(_device_log(spark, data_dir, till_day, num_days), till_day, num_days)
    loc = win.scan_day_window(_location_log(spark, data_dir, till_day, num_days), till_day, num_days)
    return dev, loc


# --- scans and sources --------------------------------------------------------


def scan_day_window(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = 30) -> DataFrame:
    """Device-log rows of the 30 days ending on the latest day, unchanged."""
    till_day = till_day or _till(spark, data_dir)
    return win.scan_day_window(_device_log(spark, data_dir, till_day, num_days), till_day, num_days)


def scan_aligned_sources(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Days of the window present in all three device logs and the location log."""
    till_day = till_day or _till(spark, data_dir)
    return win.aligned_days(
        _device_log(spark, data_dir, till_day, num_days), _location_log(spark, data_dir, till_day, num_days), till_day, num_days
    )


def union_sources(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """The three device-log sources of the window stacked, with their seq length."""
    till_day = till_day or _till(spark, data_dir)
    rows = win.union_sources(_device_log(spark, data_dir, till_day, num_days), till_day, num_days)
    return rows.select(
        "deviceId",
        "day",
        "source",
        F.when(F.col("seq").isNotNull(), F.size("seq")).cast("int").alias("n_seq"),
    )


# --- dictionaries ---------------------------------------------------------------


def read_app_tag_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """App-hash -> feature tags (``key bigint, features``); the latest line of a key wins."""
    return dicts.parse_app_tag_dictionary(_lines(spark, data_dir, "app_tag_dict"))


def read_aoi_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place label -> feature index (``key string, features``); the key 'null' serves devices with no real label."""
    return dicts.parse_aoi_dictionary(_lines(spark, data_dir, "aoi_dict"))


def read_model_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handset model -> feature tags (tab-separated lines), the key 'null' included."""
    return dicts.parse_model_dictionary(_lines(spark, data_dir, "model_dict"))


def read_top_app_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-app vocabulary: app hash -> its index, from whitespace-separated lines."""
    return dicts.parse_top_app_dictionary(_lines(spark, data_dir, "top_app_dict"))


def read_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the external linear model: line n is the weight of feature n."""
    return _weights(spark, data_dir)


# --- extraction --------------------------------------------------------------


def extract_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usable device-log row: the union of installed app keys and hashed running packages."""
    return extract.extract_apps(_device_log(spark, data_dir))


def extract_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device-log row with an id: the trimmed handset model (null when absent or empty)."""
    return extract.extract_models(_device_log(spark, data_dir))


def extract_aois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location row with an id: the place label, with '', 'null' and null all null."""
    return extract.extract_aois(_location_log(spark, data_dir))


def extract_ad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad events that happened on their directory day (UTC), with device, app name and time."""
    ads = tables.read_ad_events(spark, _path(data_dir, "ad_events"))
    return extract.extract_ad_events(ads).drop("receiveTime")


def quarantine_bad_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-log rows app extraction cannot use, with the reason, written by
    reason after checking the log against its declared schema."""
    out = run_dir(spark, "quarantine")
    return jobs.quarantine_bad_log_rows(spark, _path(data_dir, "device_log"), out)


# --- daily and period sets ---------------------------------------------------------


def daily_app_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and day: the union of its app items over the three device logs."""
    return sets.daily_app_sets(extract.extract_apps(_device_log(spark, data_dir)))


def daily_aoi_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and day: its distinct real place labels (empty if only null labels)."""
    return sets.daily_aoi_sets(extract.extract_aois(_location_log(spark, data_dir)))


def daily_model_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and day: its distinct models, a null model being the token 'null'."""
    return sets.daily_model_sets(extract.extract_models(_device_log(spark, data_dir)))


def period_app_sets(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """App sets over every day of the standard window (no day alignment)."""
    dev, _ = _window_rows(spark, data_dir, till_day, num_days)
    return sets.period_sets(sets.daily_app_sets(extract.extract_apps(dev)))


def period_aoi_sets(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Place-label sets over every day of the standard window (no day alignment)."""
    _, loc = _window_rows(spark, data_dir, till_day, num_days)
    return sets.period_sets(sets.daily_aoi_sets(extract.extract_aois(loc)))


def period_model_sets(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Model sets over every day of the standard window (no day alignment)."""
    dev, _ = _window_rows(spark, data_dir, till_day, num_days)
    return sets.period_sets(sets.daily_model_sets(extract.extract_models(dev)))


def merge_set_tables(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Period app sets of the window's two halves merged key-wise."""
    till_day = till_day or _till(spark, data_dir)
    log = _device_log(spark, data_dir, till_day, num_days)
    first_half = num_days // 2
    mid = till_day - dt.timedelta(days=num_days - first_half)
    a = sets.period_app_sets(extract.extract_apps(win.scan_day_window(log, mid, first_half)))
    b = sets.period_app_sets(extract.extract_apps(win.scan_day_window(log, till_day, num_days - first_half)))
    return sets.merge_set_tables(a, b)


# --- encodings -----------------------------------------------------------------


def encode_app_tags(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Tags of each device's window app set; devices without a tag are absent."""
    return enc.encode_app_tags(period_app_sets(spark, data_dir, till_day, num_days), read_app_tag_dictionary(spark, data_dir))


def encode_aois(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Place indices of each device's window label set; an empty set takes the 'null' entry."""
    return enc.encode_aois(period_aoi_sets(spark, data_dir, till_day, num_days), read_aoi_dictionary(spark, data_dir))


def encode_models(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Model tags of each device's window model set, the 'null' token included."""
    return enc.encode_models(period_model_sets(spark, data_dir, till_day, num_days), read_model_dictionary(spark, data_dir))


def encode_top_apps(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Indices of each device's window apps in the top-app vocabulary."""
    return enc.encode_top_apps(period_app_sets(spark, data_dir, till_day, num_days), read_top_app_dictionary(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Tag, place and model encodings of the standard window merged per tagged device."""
    return enc.assemble_features(
        encode_app_tags(spark, data_dir, till_day, num_days),
        encode_aois(spark, data_dir, till_day, num_days),
        encode_models(spark, data_dir, till_day, num_days),
    )


# --- statistics ----------------------------------------------------------------


def record_count(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Number of rows of the feature table."""
    return stats.record_count(standard_feature_table(spark, data_dir, till_day, num_days))


def feature_frequencies(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Occurrences of each feature in the feature table, beside its row count."""
    return stats.feature_frequencies(standard_feature_table(spark, data_dir, till_day, num_days))


def feature_pair_counts(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Co-occurrences of every feature pair (a < b) within feature-table rows."""
    return stats.feature_pair_counts(standard_feature_table(spark, data_dir, till_day, num_days))


def approx_feature_frequencies(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Feature counts with memory bounded by the feature index space.

    The per-task state is one counter per distinct feature, whatever the
    number of rows, so the exact partial aggregate already meets the bound.
    """
    return stats.feature_frequencies(standard_feature_table(spark, data_dir, till_day, num_days))


def approx_top_feature_pairs(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """The 100 most frequent pairs, counting only pairs of frequent features."""
    return stats.frequent_pairs(stored_feature_table(spark, data_dir, till_day, num_days), 100)


def seed_feature_lift(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Per feature: its frequency among seed devices relative to the whole population."""
    population = stored_feature_table(spark, data_dir, till_day, num_days)
    seed_rows = seeds.match_seeds(population, _values(spark, data_dir, "seed_list"), distinct=True)
    return stats.seed_feature_lift(population, seed_rows)


# --- scoring ---------------------------------------------------------------------


def score_devices(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Linear-model score of every feature-table device (sum of its feature weights)."""
    return scoring.score_devices(standard_feature_table(spark, data_dir, till_day, num_days), _weights(spark, data_dir))


def rank_devices(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """The whole population ranked by score (ties by device id), ranks 1..N."""
    return scoring.rank_devices(score_devices(spark, data_dir, till_day, num_days))


def top_k_devices(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """The 1000 best-scoring devices with their rank: the look-alike audience."""
    return scoring.top_k_devices(score_devices(spark, data_dir, till_day, num_days), TOP_K)


def approx_score_quantiles(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Score percentiles 1..99 of the population, to pick an audience cut-off."""
    return scoring.score_quantiles(score_devices(spark, data_dir, till_day, num_days))


# --- seeds -------------------------------------------------------------------------


def filter_genuine_macs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genuine-vendor lines of the uploaded list, written as one text file and read back."""
    out = run_dir(spark, "genuine-macs")
    return jobs.filter_genuine_macs(
        _values(spark, data_dir, "raw_identifiers"), _values(spark, data_dir, "mac_prefixes"), out
    )


def resolve_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices owning a listed MAC, written as one text file and read back."""
    registry = tables.read_registry(spark, _path(data_dir, "device_registry"))
    out = run_dir(spark, "resolved-ids")
    return jobs.resolve_device_ids(registry, _values(spark, data_dir, "raw_identifiers"), "mac", out)


def seed_macs_to_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genuine MAC lines (written) resolved to devices (written as one file)."""
    out = run_dir(spark, "seed-macs")
    registry = tables.read_registry(spark, _path(data_dir, "device_registry"))
    kept = jobs.filter_genuine_macs(
        _values(spark, data_dir, "raw_identifiers"), _values(spark, data_dir, "mac_prefixes"), f"{out}/genuine_macs"
    )
    return jobs.resolve_device_ids(registry, kept, "mac", f"{out}/devices")


def match_seeds(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Feature rows of the seed lines, written as id<TAB>features in one file."""
    out = run_dir(spark, "matched-seeds")
    return jobs.match_seeds(standard_feature_table(spark, data_dir, till_day, num_days), _values(spark, data_dir, "seed_list"), out)


def sample_devices(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """A reproducible 10% Bernoulli sample of the feature table (salted id hash)."""
    return seeds.sample_rows(standard_feature_table(spark, data_dir, till_day, num_days), SAMPLE_PROPORTION, SAMPLE_SALT)


def approx_seed_match_rate(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Distinct seed lines, and those naming a device with features, estimated
    with HyperLogLog sketches in one pass over the seed lines."""
    seed_lines = _values(spark, data_dir, "seed_list")
    ids = stored_feature_table(spark, data_dir, till_day, num_days).select(F.col("device_id").alias("value"), F.lit(True).alias("_known"))
    flagged = seed_lines.join(ids, "value", "left")
    rsd = 0.005
    return flagged.agg(
        F.approx_count_distinct("value", rsd).alias("seeds"),
        F.approx_count_distinct(F.when(F.col("_known"), F.col("value")), rsd).alias("matched"),
    ).select(F.col("seeds").cast("bigint"), F.least("matched", "seeds").cast("bigint").alias("matched"))



# --- jobs that write -------------------------------------------------------------------


def build_feature_table(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """The staged build (daily store, period sets, encodings, text), read back."""
    till_day = till_day or _till(spark, data_dir)
    out = run_dir(spark, "feature-build")
    return jobs.build_feature_table(_sources(spark, data_dir, till_day, num_days), till_day, num_days, out)


def build_top_app_feature_table(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Features = a device's apps among the top-app vocabulary; written as text."""
    till_day = till_day or _till(spark, data_dir)
    src = _sources(spark, data_dir, till_day, num_days)
    table = top_app_feature_table(src, read_top_app_dictionary(spark, data_dir), till_day, num_days)
    out = run_dir(spark, "top-app-features")
    textio.write_lines(textio.features_to_text(table), out)
    return textio.read_feature_table(spark, out)


def lookalike_scoring(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Build features, score with the external model, rank and write the ranking."""
    till_day = till_day or _till(spark, data_dir)
    out = run_dir(spark, "lookalike-scoring")
    features = jobs.build_feature_table(
        _sources(spark, data_dir, till_day, num_days), till_day, num_days, f"{out}/build"
    )
    return jobs.score_and_rank(features, _weights(spark, data_dir), f"{out}/scores")


def export_scores(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Ranked scores written as text, read back in file and line order."""
    out = run_dir(spark, "scores")
    jobs.export_scores(rank_devices(spark, data_dir, till_day, num_days), out)
    lines = textio.numbered_file_lines(spark, out).select(
        F.col("line_no").alias("position"), F.col("line").alias("value")
    )
    return textio.scores_from_text(lines, keep=["position"])


def build_training_set(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """10% reproducible sample of the feature table, label 0, as one LibSVM file."""
    out = run_dir(spark, "training-set")
    return jobs.build_training_set(standard_feature_table(spark, data_dir, till_day, num_days), out, 0, SAMPLE_PROPORTION, SAMPLE_SALT)


def export_libsvm(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Every feature row as a LibSVM line, positive when the device is a seed."""
    features = stored_feature_table(spark, data_dir, till_day, num_days)
    seed_ids = seeds.match_seeds(features, _values(spark, data_dir, "seed_list"), distinct=True).select(
        "device_id", F.lit(1).alias("label")
    )
    labelled = lookup_join(features, seed_ids, "device_id", "left").fillna(0, ["label"])
    out = run_dir(spark, "libsvm")
    return jobs.export_libsvm(labelled, out)


def labelled_training_export(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Seeds as positives, a 10% sample of the rest as negatives; one LibSVM file per label."""
    out = run_dir(spark, "labelled-export")
    return jobs.labelled_training_export(
        stored_feature_table(spark, data_dir, till_day, num_days),
        _values(spark, data_dir, "seed_list"),
        out,
        SAMPLE_PROPORTION,
        SAMPLE_SALT,
    )


def seed_macs_to_training_set(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Uploaded MACs -> genuine lines -> devices -> feature rows -> positive LibSVM lines."""
    out = run_dir(spark, "seed-macs-training")
    return jobs.seed_macs_to_training_set(
        _values(spark, data_dir, "raw_identifiers"),
        _values(spark, data_dir, "mac_prefixes"),
        tables.read_registry(spark, _path(data_dir, "device_registry")),
        standard_feature_table(spark, data_dir, till_day, num_days),
        out,
    )


def describe_features(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Order-2 statistics of the feature table, with both reports written."""
    out = run_dir(spark, "describe")
    return jobs.describe_features(stored_feature_table(spark, data_dir, till_day, num_days), out, 2)


def _report(spark: SparkSession, data_dir: str, name: str, till_day: Day, num_days: int) -> DataFrame:
    out = run_dir(spark, "describe")
    jobs.describe_features(stored_feature_table(spark, data_dir, till_day, num_days), out, 2)
    return textio.numbered_file_lines(spark, f"{out}/{name}")


def export_feature_report(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """The feature report file's lines, numbered from 1."""
    out = run_dir(spark, "feature-report")
    jobs.describe_features(stored_feature_table(spark, data_dir, till_day, num_days), out, 1)
    return textio.numbered_file_lines(spark, f"{out}/features")


def export_pair_report(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """The pair report file's lines, numbered from 1."""
    return _report(spark, data_dir, "pairs", till_day, num_days)


# --- text round trips -----------------------------------------------------------------


def _round_trip(spark: SparkSession, name: str, lines: DataFrame, reader) -> DataFrame:
    out = run_dir(spark, name)
    textio.write_lines(lines, out)
    return reader(spark.read.text(out))


def app_sets_text_io(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Window app sets exported as text and read back (an exact round trip)."""
    lines = textio.app_sets_to_text(period_app_sets(spark, data_dir, till_day, num_days))
    return _round_trip(spark, "app-sets", lines, textio.app_sets_from_text)


def aoi_sets_text_io(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Window place sets exported as text and read back by the text format's rules."""
    lines = textio.aoi_sets_to_text(period_aoi_sets(spark, data_dir, till_day, num_days))
    return _round_trip(spark, "aoi-sets", lines, textio.aoi_sets_from_text)


def model_sets_text_io(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Window model sets exported as '$'-separated text and read back."""
    return _round_trip(
        spark, "model-sets", textio.model_sets_to_text(period_model_sets(spark, data_dir, till_day, num_days)), textio.model_sets_from_text
    )


def export_timeline(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Launch timelines written as text; returns each device's line."""
    out = run_dir(spark, "timeline")
    timeline = launch_timeline(spark, data_dir, till_day, num_days)
    textio.write_lines(textio.timeline_to_text(timeline), out)
    lines = spark.read.text(out)
    return lines.select(F.substring_index("value", "\t", 1).alias("device_id"), F.col("value").alias("line"))


def active_hours_text_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: app-hour lines and device-hour lines written, app lines read back."""
    out = run_dir(spark, "hour-profiles")
    jobs.build_hour_profiles(tables.read_ad_events(spark, _path(data_dir, "ad_events")), out)
    lines = spark.read.schema("value string, day date").text(f"{out}/app_hours")
    return textio.app_hours_from_text(lines, keep=["day"])


# --- activity ----------------------------------------------------------------------------


def package_launch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usable device-log row: how often each hashed package occurs in its sequence."""
    return act.package_launch_counts(_device_log(spark, data_dir))


def day_ordinals(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Days of the window with ta rows, numbered 1.. oldest first without gaps."""
    till_day = till_day or _till(spark, data_dir)
    log = _device_log(spark, data_dir, till_day, num_days).where(F.col("source") == "ta")
    return act.day_ordinals(log, till_day, num_days)


def launch_timeline(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Per device: its per-row launch counts of the ta log ordered by day number."""
    till_day = till_day or _till(spark, data_dir)
    return act.launch_timeline(_device_log(spark, data_dir, till_day, num_days), till_day, num_days)


def build_activity_features(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Launch timelines of the ta log over the standard window, written as text."""
    till_day = till_day or _till(spark, data_dir)
    out = run_dir(spark, "activity")
    return jobs.build_activity_features(_device_log(spark, data_dir, till_day, num_days), till_day, num_days, out)


def active_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per directory day, device and app: the distinct UTC hours with an event that day."""
    return act.active_hours(tables.read_ad_events(spark, _path(data_dir, "ad_events")))


def device_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and device: its per-app hour lists concatenated and sorted, repeats kept."""
    return act.device_hour_profile(active_hours(spark, data_dir))


def build_hour_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-app and per-device hour lines written per day; returns the device profiles."""
    out = run_dir(spark, "hour-profiles")
    return jobs.build_hour_profiles(tables.read_ad_events(spark, _path(data_dir, "ad_events")), out)


# --- daily store ----------------------------------------------------------------------------


def daily_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged day written to a day-partitioned store (the last day twice),
    then the whole store read back."""
    src = _sources(spark, data_dir)
    store = DailyStore(spark, run_dir(spark, "daily-store"))
    first = min(win.earliest_day(src.device_log), win.earliest_day(src.location_log))
    last = max(win.latest_day(src.device_log), win.latest_day(src.location_log))
    jobs.add_days_to_store(src, store, first, last)
    jobs.add_days_to_store(src, store, last, last)
    return store.read_all_as_text()


def incremental_period_refresh(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Store the window's first days, add the rest (rewriting the boundary day),
    then refresh the period sets from the store."""
    till_day = till_day or _till(spark, data_dir)
    src = _sources(spark, data_dir, till_day, num_days)
    first = till_day - dt.timedelta(days=num_days - 1)
    split = till_day - dt.timedelta(days=14)
    store = DailyStore(spark, run_dir(spark, "incremental-store"))
    jobs.add_days_to_store(src, store, first, split)
    jobs.add_days_to_store(src, store, split, till_day)
    return jobs.refresh_period_sets(store, till_day, num_days)


# --- training ----------------------------------------------------------------------------


def _labelled(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    return training.label_seeds(stored_feature_table(spark, data_dir, till_day, num_days), _values(spark, data_dir, "seed_list"))


def _n_features(spark: SparkSession, data_dir: str) -> int:
    """Largest feature index of the app-tag, place and model dictionaries."""
    row = dicts.max_feature_index(
        read_app_tag_dictionary(spark, data_dir),
        read_aoi_dictionary(spark, data_dir),
        read_model_dictionary(spark, data_dir),
    ).first()
    return int(row[0])


def train_lookalike_weights(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Weights fitted on the non-held-out rows, written as a weight file
    (line n = feature n) and read back with the scorer's reader."""
    fit, _ = training.split_holdout(_labelled(spark, data_dir, till_day, num_days))
    return jobs.train_weights(fit, _n_features(spark, data_dir), run_dir(spark, "weights"))


def seed_lookalike_audience(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Train on all labelled rows, score the non-seed devices and keep the best 1000."""
    labelled = _labelled(spark, data_dir, till_day, num_days)
    weights = training.logistic_weights(labelled, _n_features(spark, data_dir))
    candidates = labelled.where(F.col("label") == 0).select("device_id", "features")
    return scoring.top_k_devices(scoring.score_devices(candidates, weights), TOP_K)


def weekday_window_build(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """Feature table over the last 60 weekdays (Monday to Friday) up to the
    latest log day, with the usual alignment across logs."""
    till_day = till_day or _till(spark, data_dir)
    return weekday_feature_table(_sources(spark, data_dir), till_day, num_days)


def legacy_hash_feature_build(spark: SparkSession, data_dir: str, till_day: Day = None, num_days: int = STANDARD_DAYS) -> DataFrame:
    """The staged build with the package hash the old app dictionary was keyed
    with: among the named hashes, the one under which the dictionary knows the
    most running package names, so dictionaries, weights and exports made with
    it stay valid."""
    till_day = till_day or _till(spark, data_dir)
    src = _sources(spark, data_dir)
    chosen = matching_package_hash(src.device_log, src.app_tags)
    out = run_dir(spark, f"legacy-hash-{chosen}")
    return jobs.build_feature_table(
        src, till_day, num_days, out, hash_fn=PACKAGE_HASHES[chosen]
    )
