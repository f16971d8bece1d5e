"""Physical plans: JVM-only expressions, broadcast lookups, pushed-down
predicates, pruned columns and distributed ranking."""

from __future__ import annotations

import re

import pytest
from likewise.plans import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_feature_table_has_no_python_and_broadcasts_dictionaries(spark, folder):
    plan = _plan(catalog.standard_feature_table(spark, folder))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("BroadcastHashJoin") >= 3


def test_window_reaches_the_scan(spark, folder):
    plan = _plan(catalog.period_app_sets(spark, folder))
    assert "PushedFilters: [IsNotNull(day), GreaterThanOrEqual(day," in plan


def test_daily_sets_are_shuffled_whole_and_once(spark, folder):
    plan = _plan(catalog.daily_app_sets(spark, folder))
    assert "Generate" not in plan and plan.count("hashpartitioning(") == 1


def test_model_extraction_reads_only_the_model_field(spark, folder):
    plan = _plan(catalog.extract_models(spark, folder))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "info:struct<model:string>" in schema and "seq" not in schema and "apps" not in schema


def test_scoring_broadcasts_the_weights(spark, folder):
    plan = _plan(catalog.score_devices(spark, folder))
    assert plan.count("BroadcastHashJoin") >= 4
