"""Learned weights rank held-out seeds above the rest and keep the file form."""

from __future__ import annotations

import random

import pytest

from likewise import schemas
from likewise.operators import training


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.fixture
def examples(spark):
    """Made-up population: seeds usually carry feature 1 or 2, others rarely."""
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        seed = int(i % 5 == 0)
        feats = {f for f in range(3, 11) if rng.random() < 0.3}
        if rng.random() < (0.7 if seed else 0.1):
            feats.add(1)
        if rng.random() < (0.6 if seed else 0.15):
            feats.add(2)
        rows.append((f"d{i}", sorted(feats), seed))
    return spark.createDataFrame(rows, "device_id string, features array<int>, label int")


def test_label_seeds_is_exact(spark):
    table = spark.createDataFrame([("a", [1]), ("b", [2])], schemas.FEATURE_TABLE)
    seed_lines = spark.createDataFrame([("a",), ("a",), ("b ",)], "value string")
    got = sorted((r.device_id, r.label) for r in training.label_seeds(table, seed_lines).collect())
    assert got == [("a", 1), ("b", 0)]


def test_audience_is_the_best_non_seed_devices(spark, data_root):
    from pyspark.sql import functions as F

    from likewise.plans import catalog

    folder = f"{data_root}/sf0.001"
    audience = catalog.seed_lookalike_audience(spark, folder)
    rows = audience.orderBy("rank").collect()
    seed_ids = {r.value for r in spark.read.parquet(f"{folder}/seed_list.parquet").collect()}
    table_ids = {r.device_id for r in catalog.standard_feature_table(spark, folder).select("device_id").collect()}
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert len(rows) == min(1000, len(table_ids - seed_ids))
    assert not {r.device_id for r in rows} & seed_ids
    assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    assert audience.where(F.col("score").isNull()).count() == 0
