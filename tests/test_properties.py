"""Properties that must hold for any input, checked on generated tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from likewise import schemas
from likewise.operators import ranking, sets
from likewise.sources import textio

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

set_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.lists(st.integers(0, 20), max_size=5)), max_size=12
)
feature_rows = st.lists(st.lists(st.integers(1, 12), max_size=8).map(lambda x: sorted(set(x))), max_size=15)


def _set_table(spark, rows):
    return spark.createDataFrame(rows, "device_id string, items array<bigint>")


def _as_dict(df):
    return {r.device_id: r.items for r in df.collect()}


@SETTINGS
@given(a=set_rows, b=set_rows, c=set_rows)
def test_merge_is_associative_commutative_idempotent(spark, a, b, c):
    ta, tb, tc = (_set_table(spark, x) for x in (a, b, c))
    m = sets.merge_set_tables
    left = _as_dict(m(m(ta, tb), tc))
    assert left == _as_dict(m(ta, m(tb, tc)))
    assert _as_dict(m(ta, tb)) == _as_dict(m(tb, ta))
    assert _as_dict(m(ta, ta)) == _as_dict(m(ta, _set_table(spark, [])))
    want = {}
    for dev, items in a + b + c:
        want.setdefault(dev, set()).update(items)
    assert left == {k: sorted(v) for k, v in want.items()}


@SETTINGS
@given(scores=st.lists(st.sampled_from([0.5, 1.0, -2.0, 3.25]), max_size=40), parts=st.integers(1, 7))
def test_positions_follow_the_total_order(spark, scores, parts):
    df = spark.createDataFrame([(f"d{i:03d}", s) for i, s in enumerate(scores)], "device_id string, score double")
    ranked = ranking.with_position(df.repartition(parts), [F.col("score").desc(), F.col("device_id")], "rank")
    got = sorted((r.rank, r.device_id) for r in ranked.collect())
    want = sorted(((-s, d) for d, s in ((f"d{i:03d}", s) for i, s in enumerate(scores))))
    assert got == [(i + 1, d) for i, (_, d) in enumerate(want)]


@SETTINGS
@given(rows=set_rows)
def test_app_set_text_round_trip_is_identity(spark, rows):
    merged = sets.merge_set_tables(_set_table(spark, rows), _set_table(spark, []))
    back = textio.app_sets_from_text(textio.app_sets_to_text(merged))
    assert _as_dict(back) == _as_dict(merged)


@SETTINGS
@given(rows=feature_rows)
def test_feature_text_round_trip_is_identity(spark, rows):
    table = spark.createDataFrame([(f"d{i}", r) for i, r in enumerate(rows)], schemas.FEATURE_TABLE)
    back = textio.features_from_text(textio.features_to_text(table))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, table.collect()))


def test_daily_then_period_equals_direct(spark, data_root):
    from likewise.operators import extract
    from likewise.sources import tables

    log = tables.read_device_log(spark, tables.table_path(f"{data_root}/sf0.001", "device_log"))
    rows = extract.extract_apps(log)
    via_days = _as_dict(sets.period_sets(sets.daily_app_sets(rows)))
    assert via_days == _as_dict(sets.period_app_sets(rows))
    models = extract.extract_models(log)
    assert sorted(map(tuple, sets.period_sets(sets.daily_model_sets(models)).collect())) == sorted(
        map(tuple, sets.period_model_sets(models).collect())
    )


def test_feature_table_does_not_depend_on_partitioning(spark, data_root):
    from likewise.plans.catalog import _till
    from likewise.plans.feature_build import FeatureSources, feature_table

    folder = f"{data_root}/sf0.001"
    src = FeatureSources.from_folder(spark, folder)
    till = _till(spark, folder)
    once = sorted(map(tuple, feature_table(src, till).collect()))
    src.device_log = src.device_log.repartition(5, "source")
    src.location_log = src.location_log.repartition(3)
    assert sorted(map(tuple, feature_table(src, till).collect())) == once
