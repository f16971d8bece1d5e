"""Rolled windows equal full builds, and erasures equal a store without the devices."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import diff, duck, duck_rows, spark_rows

from likewise.plans import upkeep
from likewise.plans import upkeep_sql as sql
from likewise.sources.periods import PeriodStore

CASES = {"roll_period_window": sql.ROLL_PERIOD_WINDOW_SQL, "erase_devices": sql.ERASE_DEVICES_SQL}
DAILY = "device_id string, day date, items array<string>"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_equals_sql(spark, data_root, name, folder):
    got = spark_rows(getattr(upkeep, name)(spark, f"{data_root}/{folder}"))
    want = duck_rows(duck(f"{data_root}/{folder}"), CASES[name])
    assert got == want, diff(got, want)


def test_moves(spark, scratch_dir):
    day = {n: dt.date(2024, 5, n) for n in range(1, 10)}

    def daily(*rows):
        return {"aoi": spark.createDataFrame([(d, day[n], items) for d, n, items in rows], DAILY)}

    def found():
        return {r.device_id: [(i.item, i.last_day.day) for i in r["items"]] for r in store.read().collect()}

    store = PeriodStore(spark, scratch_dir, 3)
    assert found() == {} and store.till_day is None
    store.move(daily(("a", 1, ["x", "y"]), ("a", 2, ["x"]), ("b", 2, []), ("c", 1, ["z"])), day[3])
    assert found() == {"a": [("x", 2), ("y", 1)], "b": [], "c": [("z", 1)]}
    for _ in range(2):  # repeated: nothing changes
        store.move(daily(("b", 4, ["w"])), day[4])
        assert found() == {"a": [("x", 2)], "b": [("w", 4)]}
    store.move(daily(("a", 3, ["v"]), ("c", 1, ["z"])), day[3])  # late days: one is in the window, one is not
    assert store.till_day == day[4] and found() == {"a": [("v", 3), ("x", 2)], "b": [("w", 4)]}
    store.move(daily(), day[6])  # no logs
    assert found() == {"b": [("w", 4)]}


def test_a_move_writes_only_the_new_day(spark, scratch_dir):
    store = PeriodStore(spark, scratch_dir, 3)
    for n, devices in ((1, "abc"), (2, "a")):
        day = dt.date(2024, 5, n)
        store.move({"aoi": spark.createDataFrame([(d, day, ["x"]) for d in devices], DAILY)}, day)
    written = spark.read.parquet(f"{scratch_dir}/sets").groupBy("layer").count().collect()
    assert {r.layer: r["count"] for r in written} == {0: 3, 1: 1}
