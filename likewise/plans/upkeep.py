"""Keeping stored sets up to date: moving the window on by a day, and erasing devices.

Like :mod:`likewise.plans.catalog`, each report takes a session and a folder with one
dataset per table. Windows end on ``till_day`` (default: the latest device-log day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likewise.config import run_dir
from likewise.operators import extract, seeds, sets
from likewise.plans import jobs
from likewise.plans.feature_build import FeatureSources
from likewise.sources import tables
from likewise.sources import window as win
from likewise.sources.periods import PeriodStore
from likewise.sources.store import DailyStore

PERIOD_DAYS = 30
MOVES = 7


def _daily_sets(src: FeatureSources, till_day: dt.date, num_days: int) -> dict[str, DataFrame]:
    devices = win.scan_day_window(src.device_log, till_day, num_days)
    places = win.scan_day_window(src.location_log, till_day, num_days)
    return {
        "app": sets.daily_app_sets(extract.extract_apps(devices)),
        "aoi": sets.daily_aoi_sets(extract.extract_aois(places)),
        "model": sets.daily_model_sets(extract.extract_models(devices)),
    }


def roll_window(src: FeatureSources, store: PeriodStore, till_day: dt.date) -> None:
    """Bring a store up to ``till_day``, reading each new day's logs once; a new store reads its whole window."""
    if store.till_day is None or (till_day - store.till_day).days >= store.num_days:
        store.move(_daily_sets(src, till_day, store.num_days), till_day)
    while store.till_day < till_day:
        day = store.till_day + dt.timedelta(days=1)
        store.move(_daily_sets(src, day, 1), day)


def roll_period_window(
    spark: SparkSession, data_dir: str, till_day: dt.date | None = None, num_days: int = PERIOD_DAYS, moves: int = MOVES
) -> DataFrame:
    """Period sets with each item's last day: stored for a window, then moved on day by day."""
    src = FeatureSources.from_folder(spark, data_dir)
    till_day = till_day or src.latest_day()
    store = PeriodStore(spark, run_dir(spark, "periods"), num_days)
    roll_window(src, store, till_day - dt.timedelta(days=moves))
    roll_window(src, store, till_day)
    return store.read()


def erase_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every logged day's sets, erase the devices of an uploaded list of opt-outs, and report per day."""
    src = FeatureSources.from_folder(spark, data_dir)
    store = DailyStore(spark, run_dir(spark, "erasure"))
    spans = [log.agg(F.min("day"), F.max("day")).first() for log in (src.device_log, src.location_log)]
    first, last = min(s[0] for s in spans if s[0]), max(s[1] for s in spans if s[1])
    jobs.add_days_to_store(src, store, first, last)

    def values(name: str) -> DataFrame:
        return tables.read_value_table(spark, tables.table_path(data_dir, name))

    registry = tables.read_registry(spark, tables.table_path(data_dir, "device_registry"))
    listed = seeds.filter_genuine_macs(values("raw_identifiers"), values("mac_prefixes"))
    return store.erase(seeds.resolve_device_ids(registry, listed, "mac"))
