"""Command-line entry points, one per program; run with ``spark-submit``.

    spark-submit --py-files likewise.zip likewise/cli.py build-features \\
        --device-log PATH --location-log PATH --app-tags PATH --aois PATH --models PATH \\
        --till-day 2026-06-29 --num-days 60 --out PATH --files 200

Logs are Parquet datasets; dictionaries, weights and lists are text files
(one entry per line); feature tables are ``id<TAB>f f f`` text. The session
comes from ``spark-submit`` (master, executors, ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from likewise.config import checkpoint_root
from likewise.functions.hashing import PACKAGE_HASHES
from likewise.operators import scoring, training
from likewise.operators.coverage import TOP_APPS
from likewise.plans import jobs
from likewise.plans.feature_build import FeatureSources
from likewise.sources import dictionaries as dicts
from likewise.sources import folders, tables, textio
from likewise.sources.window import window_bounds
from likewise.streaming import active_hours, daily_sets
from likewise.streaming.feature_table import FeatureTableStream


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _sources(spark: SparkSession, a) -> FeatureSources:
    if len(a.device_log) not in (1, 3):
        raise SystemExit("--device-log takes one dataset with a source column, or the ta, ad and ga datasets")
    logs = dict(zip(("ta", "ad", "ga"), a.device_log)) if len(a.device_log) == 3 else a.device_log[0]
    if a.bare_folders:
        if len(a.device_log) != 3:
            raise SystemExit("--bare-folders needs the ta, ad and ga datasets")
        device_log = folders.read_device_folders(spark, logs, a.till_day, a.num_days)
        location_log = folders.read_location_folders(spark, a.location_log, a.till_day, a.num_days)
    else:
        device_log = tables.read_device_log(spark, logs)
        location_log = tables.read_location_log(spark, a.location_log)
    return FeatureSources(
        device_log=device_log,
        location_log=location_log,
        app_tags=dicts.parse_app_tag_dictionary(dicts.number_lines(spark, a.app_tags)),
        aois=dicts.parse_aoi_dictionary(dicts.number_lines(spark, a.aois)),
        models=dicts.parse_model_dictionary(dicts.number_lines(spark, a.models)),
    )


def build_features(spark, a) -> None:
    hash_fn = PACKAGE_HASHES[a.package_hash]
    jobs.build_feature_table(
        _sources(spark, a), a.till_day, a.num_days, a.out, a.files,
        hash_fn=hash_fn, table_name=a.table, buckets=a.buckets,
    )


def filter_macs(spark, a) -> None:
    jobs.filter_genuine_macs(dicts.read_text_lines(spark, a.input), dicts.read_text_lines(spark, a.prefixes), a.out)


def resolve_ids(spark, a) -> None:
    registry = tables.read_registry(spark, a.registry)
    jobs.resolve_device_ids(registry, dicts.read_text_lines(spark, a.input), a.column, a.out)


def match_seeds(spark, a) -> None:
    jobs.match_seeds(textio.read_feature_table(spark, a.features), dicts.read_text_lines(spark, a.seeds), a.out)


def training_set(spark, a) -> None:
    jobs.build_training_set(textio.read_feature_table(spark, a.input), a.out, a.label, a.proportion)


def install_training_set(spark, a) -> None:
    a.till_day = a.cutoff + dt.timedelta(days=a.days_after)
    a.num_days = a.days_before + a.days_after
    jobs.install_training_set(_sources(spark, a), a.app, a.cutoff, a.days_before, a.days_after, a.out)


def top_apps(spark, a) -> None:
    log = tables.read_device_log(spark, a.device_log, window_bounds(a.till_day, a.num_days))
    jobs.build_top_app_dictionary(log, a.out, a.size)


def train_weights(spark, a) -> None:
    checkpoint_root(spark)
    # Labels and fitting read the table several times: parse the text once.
    features = textio.read_feature_table(spark, a.features).checkpoint(eager=True)
    jobs.train_weights(training.label_seeds(features, dicts.read_text_lines(spark, a.seeds)), a.num_features, a.out)


def audience(spark, a) -> None:
    weights = dicts.parse_model_weights(dicts.number_lines(spark, a.model))
    best = scoring.top_k_devices(scoring.score_devices(textio.read_feature_table(spark, a.features), weights), a.size)
    registry, prefixes = tables.read_registry(spark, a.registry), dicts.read_text_lines(spark, a.prefixes)
    jobs.export_audience_identifiers(best, registry, prefixes, a.out)


def describe(spark, a) -> None:
    # The reports read the table several times: parse the text once.
    checkpoint_root(spark)
    features = textio.read_feature_table(spark, a.input).checkpoint(eager=True)
    jobs.describe_features(features, a.out, a.order)


def score(spark, a) -> None:
    weights = dicts.parse_model_weights(dicts.number_lines(spark, a.model))
    jobs.score_and_rank(textio.read_feature_table(spark, a.features), weights, a.out)


def activity(spark, a) -> None:
    path = a.device_log[0]
    if a.bare_folders:
        log = folders.read_device_folders(spark, {"ta": path}, a.till_day, a.num_days)
    else:
        # The ta log's own dataset does not name its source.
        has_source = "source" in spark.read.parquet(path).columns
        log = tables.read_device_log(spark, path if has_source else {"ta": path})
    jobs.build_activity_features(log, a.till_day, a.num_days, a.out, a.files)


def hour_profiles(spark, a) -> None:
    if a.bare_folders:
        if not a.day:
            raise SystemExit("--bare-folders needs --day: the days whose hour folders are read")
        span = (max(a.day) - min(a.day)).days + 1
        events = folders.read_ad_event_folders(spark, a.ad_events, max(a.day), span)
    else:
        events = tables.read_ad_events(spark, a.ad_events)
    jobs.build_hour_profiles(events, a.out, a.day)


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()


def stream_app_sets(spark, a) -> None:
    _await([daily_sets.start_daily_app_sets(spark, a.source, a.sink, a.checkpoint, a.once, a.max_files)])


def stream_aoi_sets(spark, a) -> None:
    _await([daily_sets.start_daily_aoi_sets(spark, a.source, a.sink, a.checkpoint, a.once, a.max_files)])


def stream_hours(spark, a) -> None:
    query = active_hours.start_active_hours(
        spark, a.source, a.sink, a.checkpoint, a.allowance_hours, a.once, a.max_files
    )
    _await([query])


def stream_features(spark, a) -> None:
    app_tags = dicts.parse_app_tag_dictionary(dicts.number_lines(spark, a.app_tags))
    aois = dicts.parse_aoi_dictionary(dicts.number_lines(spark, a.aois))
    models = dicts.parse_model_dictionary(dicts.number_lines(spark, a.models))
    stream = FeatureTableStream(
        spark, a.out, app_tags, aois, models, a.till_day, a.num_days, refresh_every=a.refresh_every
    )
    stream.await_streams(
        stream.start_device_stream(a.device_log, f"{a.checkpoint}/devices", a.once, a.max_files),
        stream.start_location_stream(a.location_log, f"{a.checkpoint}/locations", a.once, a.max_files),
    )


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="likewise")
    sub = p.add_subparsers(dest="command", required=True)

    def cmd(name, fn, help_text):
        c = sub.add_parser(name, help=help_text)
        c.set_defaults(run=fn)
        return c

    def add_sources(c) -> None:
        c.add_argument("--device-log", nargs="+", required=True, help="one dataset, or the ta, ad and ga datasets")
        for name in ("--location-log", "--app-tags", "--aois", "--models", "--out"):
            c.add_argument(name, required=True)
        c.add_argument("--bare-folders", action="store_true", help="the logs lie in folders named 2026-06-29, ...")

    c = cmd("build-features", build_features, "logs of a day window -> feature table")
    add_sources(c)
    c.add_argument("--till-day", type=_day, required=True)
    c.add_argument("--num-days", type=int, required=True)
    c.add_argument("--files", type=int, default=None)
    c.add_argument(
        "--package-hash", choices=sorted(PACKAGE_HASHES), default="md5-60",
        help="hash of running package names; must match the apps keys and the app dictionaries",
    )
    c.add_argument("--table", default=None, help="also save the table to the catalog, bucketed by device_id")
    c.add_argument("--buckets", type=int, default=64)

    c = cmd("filter-macs", filter_macs, "keep MAC lines with a genuine vendor prefix")
    for name in ("--input", "--prefixes", "--out"):
        c.add_argument(name, required=True)

    c = cmd("resolve-ids", resolve_ids, "identifier list -> distinct registered devices")
    for name in ("--column", "--registry", "--input", "--out"):
        c.add_argument(name, required=True)

    c = cmd("match-seeds", match_seeds, "feature rows of the seed devices")
    for name in ("--seeds", "--features", "--out"):
        c.add_argument(name, required=True)

    c = cmd("training-set", training_set, "sample, label and write one LibSVM file")
    for name in ("--input", "--out"):
        c.add_argument(name, required=True)
    c.add_argument("--label", type=int, required=True)
    c.add_argument("--proportion", type=float, required=True)

    c = cmd("install-training-set", install_training_set, "devices that did or did not take up an app -> one LibSVM file")
    add_sources(c)
    c.add_argument("--app", type=int, required=True, help="hash of the target app")
    c.add_argument("--cutoff", type=_day, required=True, help="last day of the features; labels come from later days")
    c.add_argument("--days-before", type=int, default=30)
    c.add_argument("--days-after", type=int, default=30)

    c = cmd("top-apps", top_apps, "the most common apps of a window, as the dictionary for top-app encoding")
    for name in ("--device-log", "--out"):
        c.add_argument(name, required=True)
    c.add_argument("--till-day", type=_day, required=True)
    c.add_argument("--num-days", type=int, required=True)
    c.add_argument("--size", type=int, default=TOP_APPS)

    c = cmd("train-weights", train_weights, "feature table and seeds -> weight file of a look-alike model")
    for name in ("--features", "--seeds", "--out"):
        c.add_argument(name, required=True)
    c.add_argument("--num-features", type=int, required=True, help="lines of the weight file: the largest feature index")

    c = cmd("audience", audience, "the best devices of a model as lists of MACs, IMEIs and advertising ids")
    for name in ("--features", "--model", "--registry", "--prefixes", "--out"):
        c.add_argument(name, required=True)
    c.add_argument("--size", type=int, default=1000)

    c = cmd("describe", describe, "record count, feature and pair reports")
    for name in ("--input", "--out"):
        c.add_argument(name, required=True)
    c.add_argument("--order", type=int, required=True)

    c = cmd("score", score, "score and rank every device with a linear model")
    for name in ("--features", "--model", "--out"):
        c.add_argument(name, required=True)

    c = cmd("activity", activity, "launch timelines of the ta log")
    c.add_argument("--device-log", nargs=1, required=True)
    c.add_argument("--out", required=True)
    c.add_argument("--till-day", type=_day, required=True)
    c.add_argument("--num-days", type=int, required=True)
    c.add_argument("--files", type=int, default=None)
    c.add_argument("--bare-folders", action="store_true", help="the logs lie in folders named 2026-06-29, ...")

    c = cmd("hour-profiles", hour_profiles, "active hours per device and app, and hour profiles")
    for name in ("--ad-events", "--out"):
        c.add_argument(name, required=True)
    c.add_argument("--day", type=_day, nargs="*", default=None, help="only these directory days")
    c.add_argument("--bare-folders", action="store_true", help="the events lie in folders named 2026/06/29/13, ...")

    def stream_cmd(name, fn, help_text, *required):
        c = cmd(name, fn, help_text)
        for arg in required + ("--checkpoint",):
            c.add_argument(arg, required=True)
        c.add_argument("--once", action="store_true", help="process what has arrived, then stop")
        c.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
        return c

    stream_cmd("stream-app-sets", stream_app_sets, "daily app sets as device-log files arrive", "--source", "--sink")
    stream_cmd("stream-aoi-sets", stream_aoi_sets, "daily place sets as location files arrive", "--source", "--sink")
    c = stream_cmd("stream-hours", stream_hours, "active hours as ad-event folders arrive", "--source", "--sink")
    c.add_argument("--allowance-hours", type=int, default=48)
    c = stream_cmd(
        "stream-features", stream_features, "feature table kept current as logs arrive",
        "--device-log", "--location-log", "--app-tags", "--aois", "--models", "--out",
    )
    c.add_argument("--till-day", type=_day, required=True)
    c.add_argument("--num-days", type=int, required=True)
    c.add_argument("--refresh-every", type=int, default=1)
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"likewise-{args.command}").getOrCreate()
    args.run(spark, args)


if __name__ == "__main__":
    main()
