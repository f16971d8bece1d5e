"""Hand-worked cases on tiny made-up tables, one per rule that shapes a result."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from likewise import schemas
from likewise.plans.feature_build import FeatureSources, feature_table
from likewise.sources import dictionaries as dicts
from likewise.sources import textio

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def test_hash_matches_portable_definition(spark):
    from likewise.functions.hashing import package_hash

    got = spark.range(1).select(package_hash(F.lit("pkg.1")).alias("h")).first().h
    assert got == 104172095051276255


def _test_hash(c):
    """Made-up hash for the worked example: package a -> 101, b -> 102."""
    return F.when(c == "a", F.lit(101)).when(c == "b", F.lit(102)).cast("bigint")


def _lines(spark, rows):
    return spark.createDataFrame(list(enumerate(rows, 1)), "line_no bigint, line string")


@pytest.fixture
def worked(spark):
    """The worked example: six log rows, four location rows, three dictionaries."""
    def pk(*names):
        return None if names == (None,) else [(n,) for n in names]

    log = spark.createDataFrame(
        [
            ("d1", pk("a", "a"), {999: 1}, ("Phone X",), D1, "ta"),
            ("d1", pk("b"), {}, (None,), D2, "ad"),
            ("d2", pk(), {102: 1}, ("Unlisted",), D1, "ta"),
            ("d3", pk("a"), {}, ("Phone X",), D1, "ga"),
            ("d4", pk(), {999: 1}, ("Phone X",), D1, "ta"),
            ("d5", None, {101: 1}, ("Phone X",), D1, "ad"),
        ],
        schemas.DEVICE_LOG,
    )
    loc = spark.createDataFrame(
        [("d1", "mall", D1), ("d1", None, D2), ("d2", None, D1), ("d4", "park", D1)], schemas.LOCATION_LOG
    )
    src = FeatureSources(
        device_log=log,
        location_log=loc,
        app_tags=dicts.parse_app_tag_dictionary(_lines(spark, ["101,1 2", "102,2 3"])),
        aois=dicts.parse_aoi_dictionary(_lines(spark, ["mall,4", "park,5", "null,6"])),
        models=dicts.parse_model_dictionary(_lines(spark, ["Phone X\t7", "null\t8"])),
    )
    table = feature_table(src, D2, 2, align=False, hash_fn=_test_hash)
    weights = dicts.parse_model_weights(_lines(spark, ["0.5", "1", "-0.25", "2", "0", "-1", "0.25", "-0.25"]))
    return table, weights


def test_worked_feature_table(worked):
    table, _ = worked
    got = {r.device_id: r.features for r in table.collect()}
    assert got == {"d1": [1, 2, 3, 4, 7, 8], "d3": [1, 2, 7], "d2": [2, 3, 6]}


def test_counted_apps_bad_token_empties_only_its_list(spark):
    # A made-up line with a deliberately invalid token.
    lines = spark.createDataFrame([("d1\t101c2 bad|103c5",)], "value string")
    row = textio.counted_apps_from_text(lines).first()
    assert row.installed == [] and [(c.app, c.n) for c in row.launched] == [(103, 5)]


def test_dictionary_later_line_wins(spark):
    parsed = dicts.parse_app_tag_dictionary(_lines(spark, ["101,1", "101,2"]))
    assert [(r.key, r.features) for r in parsed.collect()] == [(101, [2])]


def test_dictionary_short_line_is_an_error(spark):
    with pytest.raises(PySparkException):
        dicts.parse_aoi_dictionary(_lines(spark, ["mall"])).collect()


def _ms(day: dt.date, h=0, m=0, s=0, ms=0) -> int:
    t = dt.datetime(day.year, day.month, day.day, h, m, s, tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000) + ms


def test_aoi_text_splits_words_and_drops_null(spark):
    sets = spark.createDataFrame([("d1", ["food court", "mall"]), ("d2", [])], "device_id string, items array<string>")
    back = {r.device_id: r.items for r in textio.aoi_sets_from_text(textio.aoi_sets_to_text(sets)).collect()}
    assert back == {"d1": ["court", "food", "mall"], "d2": []}


def test_model_text_trims_and_keeps_null_token(spark):
    lines = spark.createDataFrame([("d1\t Phone X $$null$Tab",)], "value string")
    assert textio.model_sets_from_text(lines).first().items == ["Phone X", "Tab", "null"]


def test_feature_text_bare_id_has_no_features(spark):
    lines = spark.createDataFrame([("d1\t3 1  2",), ("d2",), ("d3\t",)], "value string")
    got = {r.device_id: r.features for r in textio.features_from_text(lines).collect()}
    assert got == {"d1": [3, 1, 2], "d2": [], "d3": []}


def test_app_hours_text_cuts_key_at_first_colon(spark):
    # Made-up lines, two of them deliberately malformed.
    lines = spark.createDataFrame([("d1:a:b\t1,2",), ("d2:null\t5",), ("bad line",), ("x\ty\tz",)], "value string")
    got = sorted((r.device_id, r.app_name, r.hours) for r in textio.app_hours_from_text(lines).collect())
    assert got == [("d1", "a:b", [1, 2]), ("d2", None, [5])]


def test_weekday_window_skips_weekends():
    from likewise.sources.window import weekday_window

    days = weekday_window(dt.date(2026, 6, 29), 6)
    assert days == [dt.date(2026, 6, d) for d in (22, 23, 24, 25, 26, 29)]


def test_schema_check_names_missing_and_retyped_columns():
    from pyspark.sql import types as T

    found = T.StructType([T.StructField("deviceId", T.LongType()), T.StructField("day", T.DateType())])
    problems = schemas.schema_mismatches(found, schemas.DEVICE_LOG)
    assert "deviceId: bigint instead of string" in problems
    assert "seq: missing" in problems and not any(p.startswith("day") for p in problems)


def test_the_dictionary_decides_the_package_hash(spark):
    from likewise.functions.hashing import PACKAGE_HASHES
    from likewise.plans.feature_build import dictionary_hit_rates, matching_package_hash

    log = spark.createDataFrame([("d1", [("a",), ("b",)], {}, ("M",), D1, "ta")], schemas.DEVICE_LOG)
    for name, fn in PACKAGE_HASHES.items():
        keys = [r.k for r in spark.createDataFrame([("a",), ("c",)], "n string").select(fn(F.col("n")).alias("k")).collect()]
        tags = dicts.parse_app_tag_dictionary(_lines(spark, [f"{k},1" for k in keys]))
        assert matching_package_hash(log, tags) == name
        rates = {r.hash_name: (r.names, r.hits) for r in dictionary_hit_rates(log, tags, PACKAGE_HASHES).collect()}
        assert rates[name] == (2, 1)
