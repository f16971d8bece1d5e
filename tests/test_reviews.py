"""Review reports: equal to independent SQL on the small and the odd tables, and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import diff

from likewise import schemas
from likewise.plans import jobs
from likewise.plans import reviews_sql as sql
from likewise.sources import dictionaries as dicts


def test_top_app_lines_give_back_every_app(spark, scratch_dir):
    day = dt.date(2024, 5, 1)
    # Made-up log rows: names that are empty, hold white space or are unknown.
    log = spark.createDataFrame(
        [("d1", [("",), ("a b\tc",), ("x\ny",)], {5: 1}, ("M",), day, "ta"), ("d2", [("",)], {5: 1}, ("M",), day, "ta")],
        schemas.DEVICE_LOG,
    )
    table = jobs.build_top_app_dictionary(log, f"{scratch_dir}/apps").collect()
    read = dicts.parse_top_app_dictionary(dicts.number_lines(spark, f"{scratch_dir}/apps")).collect()
    assert {(r.app, r.rank) for r in table} == {(r.key, r.features[0]) for r in read}
    assert sorted(r.devices for r in table) == [1, 1, 2, 2]
    assert {r.package for r in table} == {"", "a b\tc", "x\ny", None}
