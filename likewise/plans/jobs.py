"""Jobs that write their stages and results: the feature build and the
programs around it (seeds, training sets, reports, scores, activity).

Every job takes input DataFrames and output paths, so the same code runs
from :mod:`likewise.cli` over files and from the catalog over tables. Text
outputs use the formats of :mod:`likewise.sources.textio`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likewise import schemas
from likewise.config import checkpoint_root, run_together
from likewise.functions.hashing import package_hash
from likewise.operators import activity, audience, coverage, encode, extract, scoring, seeds, sets, stats, training
from likewise.operators.joins import all_fit_broadcast, lookup_join
from likewise.plans.feature_build import STANDARD_DAYS, FeatureSources, feature_table, window_days
from likewise.sources import dictionaries as dicts
from likewise.sources import tables, textio
from likewise.sources.store import FAMILIES, DailyStore
from likewise.sources.window import day_list, keep_days, scan_day_window

# --- feature build ------------------------------------------------------------------


def _daily_producers(src: FeatureSources, days: list[dt.date], till_day, num_days: int, hash_fn):
    dev = keep_days(scan_day_window(src.device_log, till_day, num_days), days)
    loc = keep_days(scan_day_window(src.location_log, till_day, num_days), days)
    return {
        "app": lambda todo: sets.daily_app_sets(extract.extract_apps(dev.where(F.col("day").isin(todo)), hash_fn)),
        "aoi": lambda todo: sets.daily_aoi_sets(extract.extract_aois(loc.where(F.col("day").isin(todo)))),
        "model": lambda todo: sets.daily_model_sets(extract.extract_models(dev.where(F.col("day").isin(todo)))),
    }


def fill_daily_store(
    src: FeatureSources,
    store: DailyStore,
    till_day: dt.date,
    num_days: int,
    align: bool = True,
    hash_fn=package_hash,
) -> list[dt.date]:
    """Write the daily sets of every build day that the store lacks.

    Days whose latest store write finished are skipped; missing days and days
    of a write that never finished are (re)written, replacing any partial
    output. Returns the build's days (at most ``num_days`` dates).
    """
    wanted = day_list(window_days(src, till_day, num_days, align))
    producers = _daily_producers(src, wanted, till_day, num_days, hash_fn)
    done = store.completed_days()
    todo = {f: [d for d in wanted if (f, d) not in done] for f in FAMILIES}
    entries = [(f, d) for f in FAMILIES for d in todo[f]]
    store.start(entries)
    run_together(
        *[
            (lambda f=f: store.write_days(f, producers[f](todo[f]), todo[f], mark=False))
            for f in FAMILIES
            if todo[f]
        ]
    )
    store.finish(entries)
    return wanted


def period_sets_from_store(store: DailyStore, days: list[dt.date] | None = None) -> dict[str, DataFrame]:
    """Period sets per family from the stored daily sets of ``days`` (all if None)."""
    return {f: sets.period_sets(store.read(f, days)) for f in FAMILIES}


def build_feature_table(
    src: FeatureSources,
    till_day: dt.date,
    num_days: int,
    out_dir: str,
    num_files: int | None = None,
    align: bool = True,
    hash_fn=package_hash,
    table_name: str | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Logs -> daily store -> period sets -> encodings -> feature table text.

    Output folders under ``out_dir``: ``daily`` (the store), ``period/<family>``,
    ``encoded/<family>`` and ``features`` (``id<TAB>f f f`` text in
    ``num_files`` files). Rerunning with the same arguments resumes: finished
    days of the store are not recomputed. With ``table_name`` the table is also
    saved to the catalog bucketed and sorted by ``device_id`` (see
    :func:`save_bucketed`). Returns the feature table read back from the text.
    """
    spark = src.device_log.sparkSession
    out = out_dir.rstrip("/")
    store = DailyStore(spark, f"{out}/daily", hash_fn.__name__)
    days = fill_daily_store(src, store, till_day, num_days, align, hash_fn)

    run_together(
        *[
            (lambda f=f, df=df: df.write.mode("overwrite").parquet(f"{out}/period/{f}"))
            for f, df in period_sets_from_store(store, days).items()
        ]
    )
    period = {f: spark.read.parquet(f"{out}/period/{f}") for f in FAMILIES}

    fits = all_fit_broadcast([src.app_tags, src.aois, src.models])
    encoded = {
        "app": encode.encode_app_tags(period["app"], src.app_tags, fits[0]),
        "aoi": encode.encode_aois(period["aoi"], src.aois, fits[1]),
        "model": encode.encode_models(period["model"], src.models, fits[2]),
    }
    run_together(
        *[(lambda f=f, df=df: df.write.mode("overwrite").parquet(f"{out}/encoded/{f}")) for f, df in encoded.items()]
    )
    enc = {f: spark.read.parquet(f"{out}/encoded/{f}") for f in FAMILIES}

    table = encode.assemble_features(enc["app"], enc["aoi"], enc["model"])
    textio.write_lines(textio.features_to_text(table), f"{out}/features", num_files)
    if table_name is not None:
        save_bucketed(textio.read_feature_table(spark, f"{out}/features"), table_name, buckets)
    return textio.read_feature_table(spark, f"{out}/features")


def save_bucketed(features: DataFrame, table_name: str, buckets: int = 64) -> None:
    """Save a feature table to the catalog, bucketed and sorted by ``device_id``.

    Reading it back, Spark knows rows are hash-partitioned by device, so
    per-device aggregations (scoring) and joins with another table bucketed
    the same way need no shuffle of the feature table.
    """
    (
        features.write.mode("overwrite")
        .bucketBy(buckets, "device_id")
        .sortBy("device_id")
        .format("parquet")
        .saveAsTable(table_name)
    )


def add_days_to_store(
    src: FeatureSources, store: DailyStore, first_day: dt.date, last_day: dt.date, hash_fn=package_hash
) -> None:
    """Write (or rewrite) the daily sets of every logged day in [first_day, last_day].

    All logged days are stored, without cross-log alignment, so period sets
    refreshed from the store equal period sets over the same calendar days.
    """
    num_days = (last_day - first_day).days + 1
    wanted = day_list(window_days(src, last_day, num_days, align=False))
    producers = _daily_producers(src, wanted, last_day, num_days, hash_fn)
    entries = [(f, d) for f in FAMILIES for d in wanted]
    store.start(entries)
    run_together(*[(lambda f=f: store.write_days(f, producers[f](wanted), wanted, mark=False)) for f in FAMILIES])
    store.finish(entries)


def refresh_period_sets(store: DailyStore, till_day: dt.date, num_days: int) -> DataFrame:
    """Period sets of every family over a window, from the store, as text items.

    Returns ``family, device_id, items array<string>`` (binary string order).
    """
    lo = till_day - dt.timedelta(days=num_days - 1)
    parts = []
    for family in FAMILIES:
        daily = store.read(family).where(F.col("day").between(F.lit(lo), F.lit(till_day)))
        merged = sets.period_sets(daily)
        parts.append(
            merged.select(
                F.lit(family).alias("family"),
                "device_id",
                F.array_sort(F.transform("items", lambda x: x.cast("string"))).alias("items"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- log validation ---------------------------------------------------------------


def quarantine_bad_log_rows(spark: SparkSession, device_log_path: str, out_path: str) -> DataFrame:
    """Check the device log against its declared schema, then write the rows
    that app extraction cannot use, partitioned by reason.

    A column that is missing or stored with another type fails the job with
    the list of mismatches, before any row is read. Returns the written rows.
    """
    found = spark.read.parquet(device_log_path).schema
    problems = schemas.schema_mismatches(found, schemas.DEVICE_LOG)
    if problems:
        raise ValueError("device log does not match its declared schema: " + "; ".join(problems))
    bad = extract.quarantine_app_rows(tables.read_device_log(spark, device_log_path))
    bad.write.mode("overwrite").partitionBy("reason").parquet(out_path)
    return spark.read.schema("deviceId string, day date, source string, reason string").parquet(out_path)


# --- seeds and training sets ------------------------------------------------------


def filter_genuine_macs(lines: DataFrame, prefixes: DataFrame, out_path: str) -> DataFrame:
    """Keep genuine-vendor lines and write them as one text file.

    Returns the kept lines untouched (a text reader would cut a trailing
    carriage return, which is part of the uploaded line).
    """
    kept = seeds.filter_genuine_macs(lines, prefixes)
    textio.write_lines(kept, out_path, num_files=1)
    return kept


def resolve_device_ids(registry: DataFrame, identifiers: DataFrame, column: str, out_path: str) -> DataFrame:
    """Resolve identifiers to distinct devices and write the ids as one text file."""
    ids = seeds.resolve_device_ids(registry, identifiers, column)
    textio.write_lines(ids.select(F.col("device_id").alias("value")), out_path, num_files=1)
    return ids.sparkSession.read.text(out_path).select(F.col("value").alias("device_id"))


def match_seeds(features: DataFrame, seed_lines: DataFrame, out_path: str) -> DataFrame:
    """Feature rows of the seeds, written as ``id<TAB>features`` in one file."""
    matched = seeds.match_seeds(features, seed_lines)
    textio.write_lines(textio.features_to_text(matched), out_path, num_files=1)
    return textio.read_feature_table(features.sparkSession, out_path)


def build_training_set(
    features: DataFrame, out_path: str, label: int, proportion: float, salt: str = "s1"
) -> DataFrame:
    """Sample rows, attach one label and write one LibSVM file.

    Returns ``device_id, line`` of the written lines.
    """
    checkpoint_root(features.sparkSession)
    sampled = seeds.sample_rows(features, proportion, salt)
    # Stored once: the lines are both written and returned.
    lines = seeds.labelled_lines(sampled, label).checkpoint(eager=True)
    textio.write_lines(lines.select(F.col("line").alias("value")), out_path, num_files=1)
    return lines


def export_libsvm(labelled: DataFrame, out_path: str, num_files: int | None = None) -> DataFrame:
    """``device_id, features, label`` rows written as LibSVM text files."""
    lines = labelled.select("device_id", seeds.libsvm_line(F.col("label")).alias("line"))
    textio.write_lines(lines.select(F.col("line").alias("value")), out_path, num_files)
    return lines


def labelled_training_export(
    features: DataFrame, seed_lines: DataFrame, out_dir: str, proportion: float, salt: str = "s1"
) -> DataFrame:
    """Seeds as positives and a sample of the rest as negatives: one LibSVM file per label."""
    checkpoint_root(features.sparkSession)
    examples = seeds.training_examples(features, seed_lines, proportion, salt)
    # Stored once: the lines are written to two files and returned.
    lines = examples.select("device_id", "label", seeds.libsvm_line(F.col("label")).alias("line")).checkpoint(eager=True)
    run_together(
        *[
            (
                lambda label=label, name=name: textio.write_lines(
                    lines.where(F.col("label") == label).select(F.col("line").alias("value")),
                    f"{out_dir.rstrip('/')}/{name}",
                    num_files=1,
                )
            )
            for label, name in ((1, "positive"), (0, "negative"))
        ]
    )
    return lines.select("device_id", "line")


def install_training_set(
    src: FeatureSources, app: int, cutoff: dt.date, days_before: int, days_after: int, out_path: str
) -> DataFrame:
    """Devices that did or did not take up an app after the cut-off, written as one LibSVM file.

    Features come from the ``days_before`` days up to the cut-off, labels from the
    ``days_after`` days behind it. Devices that had the app before are left
    out. Returns ``device_id, label, line``.
    """
    checkpoint_root(src.device_log.sparkSession)
    last = cutoff + dt.timedelta(days=days_after)
    apps = extract.extract_apps(src.device_log.where(F.col("day") <= F.lit(last)))
    labelled = training.label_installs(feature_table(src, cutoff, days_before), apps, app, cutoff)
    lines = labelled.select("device_id", "label", seeds.libsvm_line(F.col("label")).alias("line")).checkpoint(eager=True)
    textio.write_lines(lines.select(F.col("line").alias("value")), out_path, num_files=1)
    return lines


def train_weights(labelled: DataFrame, n_features: int, out_path: str) -> DataFrame:
    """Fit weights on ``device_id, features, label`` rows and write them as a weight file (line n = feature n).

    Returns them as the scorer reads them from that file.
    """
    checkpoint_root(labelled.sparkSession)
    weights = training.logistic_weights(labelled, n_features).checkpoint(eager=True)
    lines = weights.select("feature", F.col("weight").cast("string").alias("value"))
    textio.write_lines(lines, out_path, num_files=1, sort_within=[F.col("feature")])
    return dicts.parse_model_weights(textio.numbered_file_lines(labelled.sparkSession, out_path))


def export_audience_identifiers(audience_rows: DataFrame, registry: DataFrame, prefixes: DataFrame, out_dir: str) -> DataFrame:
    """Write an audience's MACs, IMEIs and advertising ids as one list each; returns them with their devices."""
    checkpoint_root(registry.sparkSession)
    found = audience.audience_identifiers(audience_rows, registry, prefixes).checkpoint(eager=True)
    run_together(
        *[
            (lambda t=t: textio.write_lines(found.where(F.col("type") == t).select("value"), f"{out_dir.rstrip('/')}/{t}", num_files=1))
            for t in audience.IDENTIFIER_TYPES
        ]
    )
    return found


def seed_macs_to_training_set(
    raw: DataFrame, prefixes: DataFrame, registry: DataFrame, features: DataFrame, out_dir: str
) -> DataFrame:
    """Raw MAC list -> genuine lines -> devices -> feature rows -> positive LibSVM file."""
    out = out_dir.rstrip("/")
    kept = filter_genuine_macs(raw, prefixes, f"{out}/genuine_macs")
    ids = resolve_device_ids(registry, kept, "mac", f"{out}/devices")
    rows = lookup_join(features, ids, "device_id", "left_semi")
    textio.write_lines(textio.features_to_text(rows), f"{out}/matched", num_files=1)
    matched = textio.read_feature_table(features.sparkSession, f"{out}/matched")
    lines = seeds.labelled_lines(matched, 1)
    textio.write_lines(lines.select(F.col("line").alias("value")), f"{out}/libsvm", num_files=1)
    return lines


# --- reports and scores ----------------------------------------------------------------


def describe_features(features: DataFrame, out_dir: str, order: int) -> DataFrame:
    """Write the feature report (order >= 1) and the pair report (order >= 2).

    Each report is one file, written by a single task after a distributed
    aggregation and sort; its size is bounded by the feature (pair) count.
    Returns the statistics as rows.
    """
    out = out_dir.rstrip("/")
    checkpoint_root(features.sparkSession)
    # Counted once: the rows are both written and returned.
    found = stats.describe_features(features, order).checkpoint(eager=True)
    writes = []
    if order >= 1:
        frequencies = found.where("kind = 'feature'").select(F.col("feature_a").alias("feature"), "n")
        report = textio.feature_report_lines(frequencies, found.where("kind = 'records'").select("n"))
        writes.append(
            lambda: textio.write_lines(
                report, f"{out}/features", num_files=1, sort_within=textio.feature_report_order()
            )
        )
    if order >= 2:
        pairs = textio.pair_report_lines(found.where("kind = 'pair'"))
        writes.append(
            lambda: textio.write_lines(pairs, f"{out}/pairs", num_files=1, sort_within=textio.pair_report_order())
        )
    run_together(*writes)
    return found


def export_scores(ranked: DataFrame, out_path: str) -> None:
    """Write ranked rows as ``id<TAB>score`` part files in global rank order.

    The ranked rows are range-partitioned in rank order; each part file holds a
    contiguous slice, sorted within itself.
    """
    lines = ranked.select("rank", textio.score_line().alias("value"))
    lines.sortWithinPartitions("rank").select("value").write.mode("overwrite").text(out_path)


def score_and_rank(features: DataFrame, weights: DataFrame, out_path: str) -> DataFrame:
    """Score every device, rank the population and write the ranked scores."""
    ranked = scoring.rank_devices(scoring.score_devices(features, weights))
    export_scores(ranked, out_path)
    return ranked


def build_top_app_dictionary(device_log: DataFrame, out_path: str, size: int = coverage.TOP_APPS) -> DataFrame:
    """Rank the most common apps and write them as one dictionary file.

    A line holds rank, name and hash, parted by tabs. White space in a name is
    written as ``_`` and an absent or empty name as ``-``, so every line reads back.
    """
    checkpoint_root(device_log.sparkSession)
    ranked = coverage.top_apps(device_log, size).checkpoint(eager=True)
    name = F.coalesce(F.nullif(F.regexp_replace("package", r"\s+", "_"), F.lit("")), F.lit("-"))
    lines = ranked.select("rank", F.concat_ws("\t", F.col("rank"), name, F.col("app")).alias("value"))
    textio.write_lines(lines, out_path, num_files=1, sort_within=[F.col("rank")])
    return ranked


# --- activity ------------------------------------------------------------------------


def build_activity_features(
    device_log: DataFrame, till_day: dt.date, num_days: int, out_path: str, num_files: int | None = None
) -> DataFrame:
    """Per device launch timeline of the ta log, written as timeline text."""
    checkpoint_root(device_log.sparkSession)
    timeline = activity.launch_timeline(device_log, till_day, num_days).checkpoint(eager=True)
    textio.write_lines(textio.timeline_to_text(timeline), out_path, num_files)
    return timeline


def build_hour_profiles(ad_events: DataFrame, out_dir: str, days: list[dt.date] | None = None) -> DataFrame:
    """Per day: ``id:app<TAB>hours`` and ``id<TAB>hours`` text, partitioned by day.

    Returns the per-device hour profiles.
    """
    out = out_dir.rstrip("/")
    # Both outputs derive from the per-app hours, far smaller than the raw
    # events; checkpoint them once instead of re-reading the events twice.
    checkpoint_root(ad_events.sparkSession)
    app_hours = activity.active_hours(ad_events, days).checkpoint(eager=True)
    profile = activity.device_hour_profile(app_hours)
    app_lines = textio.app_hours_to_text(app_hours, keep=["day"])
    device_lines = textio.device_hours_to_text(profile, keep=["day"])
    run_together(
        lambda: app_lines.write.mode("overwrite").partitionBy("day").text(f"{out}/app_hours"),
        lambda: device_lines.write.mode("overwrite").partitionBy("day").text(f"{out}/device_hours"),
    )
    return profile
