"""Daily store rewrites and resumes; streams restart without loss or repeats."""

from __future__ import annotations

import datetime as dt
import glob
import os
from dataclasses import replace

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from likewise import schemas
from likewise.operators import extract, sets
from likewise.streaming import active_hours

DAYS = [dt.date(2024, 3, d) for d in (1, 2, 3)]


def _log(spark):
    """A made-up device log: three devices over three days, one repeated row."""
    rows = [
        ("d1", [("a",)], {7: 1}, ("M",), DAYS[0], "ta"),
        ("d1", [("a",)], {7: 1}, ("M",), DAYS[0], "ta"),
        ("d1", [("b",)], {}, (None,), DAYS[1], "ad"),
        ("d2", [], {8: 1}, (" N ",), DAYS[1], "ga"),
        ("d3", [("c",), (None,)], {9: 1}, ("M",), DAYS[2], "ta"),
        (None, [("a",)], {1: 1}, ("M",), DAYS[2], "ta"),
    ]
    return spark.createDataFrame(rows, schemas.DEVICE_LOG)


def _daily(spark):
    return sets.daily_app_sets(extract.extract_apps(_log(spark)))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _files(folder):
    """Every Parquet file below a folder, hidden and temporary ones included, with its devices."""
    found = {}
    for name in glob.glob(f"{folder}/**/*", recursive=True, include_hidden=True):
        if name.endswith(".parquet") and os.path.isfile(name):
            table = pq.ParquetFile(name).read()
            found[name] = set(table.column("device_id").to_pylist()) if "device_id" in table.column_names else set()
    return found


def _plan_text(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_active_hours_stream_drops_only_too_late_events(spark, scratch_dir):
    hour = 3_600_000
    base = int(dt.datetime(2024, 3, 3, tzinfo=dt.timezone.utc).timestamp() * 1000)
    events = spark.createDataFrame(
        [
            ("d1", base + 5 * hour, ("news",), DAYS[2], 5),
            ("d1", base - 20 * hour, ("news",), DAYS[2], 6),   # 26 h late: kept, for 2 March
            ("d1", base - 43 * hour, ("news",), DAYS[2], 6),   # 49 h late: dropped
            ("d2", base + 1, None, DAYS[2], 0),
            (None, base, ("news",), DAYS[2], 0),
        ],
        schemas.AD_EVENTS,
    )
    landing, sink, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    events.write.partitionBy("day", "hour").parquet(landing)
    active_hours.start_active_hours(spark, landing, sink, ckpt).awaitTermination()
    got = _rows(active_hours.read_active_hours(spark, sink))
    assert got == [
        (DAYS[1], "d1", "news", [4]),
        (DAYS[2], "d1", "news", [5]),
        (DAYS[2], "d2", None, [0]),
    ]


def test_per_source_folders_read_like_one_table(spark, scratch_dir):
    from likewise.sources import tables

    log = _log(spark)
    for source in ("ta", "ad", "ga"):
        log.where(F.col("source") == source).drop("source").write.partitionBy("day").parquet(f"{scratch_dir}/{source}")
    stacked = tables.read_device_log(spark, {s: f"{scratch_dir}/{s}" for s in ("ta", "ad", "ga")})
    cols = ["deviceId", "day", "source"]
    assert _rows(stacked.select(*cols)) == _rows(log.select(*cols))


def test_dated_folders_read_the_window_and_skip_absent_days(spark, scratch_dir):
    from likewise.sources.folders import read_folders

    log = _log(spark)
    for day in (DAYS[0], DAYS[2]):
        log.where(F.col("day") == day).drop("day").write.parquet(f"{scratch_dir}/{day.isoformat()}")
    rows = read_folders(spark, scratch_dir, schemas.DEVICE_LOG, DAYS[2], 3)
    got = _rows(rows.select("deviceId", "day", "source"))
    assert got == _rows(log.where(F.col("day").isin(DAYS[0], DAYS[2])).select("deviceId", "day", "source"))
    assert read_folders(spark, scratch_dir, schemas.DEVICE_LOG, dt.date(2030, 1, 1), 2).count() == 0


def test_build_over_a_window_without_aligned_days_is_empty(spark, data_root, scratch_dir):
    from likewise.plans import jobs
    from likewise.plans.feature_build import FeatureSources

    src = FeatureSources.from_folder(spark, f"{data_root}/sf0.001")
    table = jobs.build_feature_table(src, dt.date(2030, 1, 1), 5, scratch_dir)
    assert table.count() == 0 and table.columns == ["device_id", "features"]
