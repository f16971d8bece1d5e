"""Logs in bare date and hour folders: what is read, what is skipped, what is reported."""

from __future__ import annotations

import datetime as dt
import os

from likewise import cli, schemas
from likewise.plans import catalog
from likewise.sources import folders

TILL = dt.date(2024, 5, 3)


def _write(spark, schema, rows, path):
    df = spark.createDataFrame(rows, schema)
    df.drop("day", "hour", "source").coalesce(1).write.parquet(path)


def test_rows_get_their_folder_s_day_and_hour(spark, scratch_dir):
    day = dt.date(2000, 1, 1)  # not stored
    # Made-up log rows for the test.
    for source in ("ta", "ad"):
        for name in ("2024-05-01", "2024-05-03", "2024-04-30"):
            _write(spark, schemas.DEVICE_LOG, [("d1", [("a",)], {}, ("M",), day, "")] * 2, f"{scratch_dir}/{source}/{name}")
    os.makedirs(f"{scratch_dir}/ad/2024-05-03/_temporary")
    _write(spark, schemas.LOCATION_LOG, [("d1", "mall", day), (None, "mall", day)], f"{scratch_dir}/loc/2024-05-02")
    for name in ("2024/05/02/00", "2024/05/02/23", "2024/05/04/01"):
        _write(spark, schemas.AD_EVENTS, [("d1", 0, ("A",), day, 5)], f"{scratch_dir}/ads/{name}")

    ads = folders.read_ad_event_folders(spark, f"{scratch_dir}/ads", TILL, 3).collect()
    assert sorted((r.day, r.hour) for r in ads) == [(dt.date(2024, 5, 2), 0), (dt.date(2024, 5, 2), 23)]

    roots = {"ta": f"{scratch_dir}/ta", "ad": f"{scratch_dir}/ad"}
    report = folders.folder_report(spark, roots, f"{scratch_dir}/loc", f"{scratch_dir}/ads", TILL, 3)
    got = {(r.log, r.day.day): (r.records, r.devices, r.hours) for r in report.collect()}
    none = (0, 0, None)
    assert got == {
        ("ta", 1): (2, 1, None), ("ta", 2): none, ("ta", 3): (2, 1, None),
        ("ad", 1): (2, 1, None), ("ad", 2): none, ("ad", 3): none,
        ("location", 1): none, ("location", 2): (2, 1, None), ("location", 3): none,
        ("ad_events", 1): (0, 0, 0), ("ad_events", 2): (2, 1, 2), ("ad_events", 3): (0, 0, 0),
    }


def test_only_the_window_s_day_folders_are_opened(spark, scratch_dir):
    # Made-up log rows; the oldest folder holds a broken file.
    days = [dt.date(2024, 5, n) for n in (1, 2, 3)]
    log = spark.createDataFrame([("d1", [("a",)], {5: n}, ("M",), day, "ta") for n, day in enumerate(days)], schemas.DEVICE_LOG)
    path = f"{scratch_dir}/device_log.parquet"
    log.write.partitionBy("day").parquet(path)
    with open(f"{path}/day=2024-05-01/part-broken.parquet", "w") as broken:
        broken.write("made up: not a Parquet file")
    assert catalog._till(spark, scratch_dir) == days[2]
    assert {r.day for r in catalog.scan_day_window(spark, scratch_dir, num_days=2).collect()} == set(days[1:])
    assert {r.day for r in catalog.scan_day_window(spark, scratch_dir, days[1], 1).collect()} == {days[1]}
    assert catalog.scan_day_window(spark, scratch_dir, dt.date(2030, 1, 1), 2).collect() == []


def test_a_root_without_folders_has_no_rows(spark, scratch_dir):
    assert folders.read_location_folders(spark, scratch_dir, TILL, 3).collect() == []


def test_programs_read_bare_folders(spark, scratch_dir):
    day = dt.date(2000, 1, 1)  # not stored
    # Made-up log rows and dictionaries for the test.
    for source in ("ta", "ad", "ga"):
        _write(spark, schemas.DEVICE_LOG, [("d1", [("a",)], {5: 1}, ("M",), day, "")], f"{scratch_dir}/{source}/2024-05-02")
    _write(spark, schemas.LOCATION_LOG, [("d1", "mall", day)], f"{scratch_dir}/loc/2024-05-02")
    at_one = int(dt.datetime(2024, 5, 2, 1, 30, tzinfo=dt.UTC).timestamp() * 1000)
    _write(spark, schemas.AD_EVENTS, [("d1", at_one, ("A",), day, 5)], f"{scratch_dir}/ads/2024/05/02/01")
    for name, line in {"tags": "5,1 2", "aois": "mall,3", "models": "M\t4"}.items():
        spark.createDataFrame([(line,)], "value string").write.text(f"{scratch_dir}/{name}")
    window = ["--till-day", str(TILL), "--num-days", "3", "--bare-folders"]
    cli.main([
        "build-features", "--device-log", *[f"{scratch_dir}/{s}" for s in ("ta", "ad", "ga")], "--location-log", f"{scratch_dir}/loc",
        "--app-tags", f"{scratch_dir}/tags", "--aois", f"{scratch_dir}/aois", "--models", f"{scratch_dir}/models",
        "--out", f"{scratch_dir}/build", *window,
    ])
    assert [r.value for r in spark.read.text(f"{scratch_dir}/build/features").collect()] == ["d1\t1 2 3 4"]
    cli.main(["activity", "--device-log", f"{scratch_dir}/ta", "--out", f"{scratch_dir}/timeline", *window])
    assert spark.read.text(f"{scratch_dir}/timeline").count() == 1
    cli.main(["hour-profiles", "--ad-events", f"{scratch_dir}/ads", "--out", f"{scratch_dir}/hours", "--day", "2024-05-02", "--bare-folders"])
    assert [r.value for r in spark.read.text(f"{scratch_dir}/hours/device_hours").collect()] == ["d1\t1"]
