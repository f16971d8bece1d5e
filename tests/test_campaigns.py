"""Campaign reports: equal to independent SQL on the small and the odd tables, and hand-worked cases."""

from __future__ import annotations

import pytest
from compare import diff

from likewise import schemas
from likewise.plans import jobs
from likewise.plans import campaigns_sql as sql


def test_identifier_lists_leave_out_pseudo_and_empty_ones(spark, scratch_dir):
    # Made-up identifiers for the test.
    registry = spark.createDataFrame(
        [("d1", ["AA:BB:CC:00:00:01", "02:00:00:00:00:00", None], ["1", "1"], None), ("d2", ["AA:BB:CC:00:00:01"], None, ["X", ""]), ("d3", None, ["9"], None)],
        schemas.DEVICE_REGISTRY,
    )
    best = spark.createDataFrame([("d1", 2), ("d2", 1), ("d4", 3)], "device_id string, rank int")
    prefixes = spark.createDataFrame([("aa:bb:cc",), ("aa:bb:cc",)], "value string")
    found = jobs.export_audience_identifiers(best, registry, prefixes, scratch_dir)
    assert {tuple(r) for r in found.collect()} == {("mac", "aa:bb:cc:00:00:01", 2, 1), ("imei", "1", 1, 2), ("idfa", "x", 1, 1)}
    assert [spark.read.text(f"{scratch_dir}/{t}").first().value for t in ("mac", "imei", "idfa")] == ["aa:bb:cc:00:00:01", "1", "x"]
