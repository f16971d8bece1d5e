"""Approximate reports stay within their accuracy bounds of the exact answer."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from likewise.plans import catalog


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_score_quantiles_have_ranks_near_their_percentile(spark, folder):
    scores = sorted(r.score for r in catalog.score_devices(spark, folder).collect())
    n = len(scores)
    got = {r.percentile: r.score for r in catalog.approx_score_quantiles(spark, folder).collect()}
    assert sorted(got) == list(range(1, 100))
    for p, s in got.items():
        assert s in scores
        lo = scores.index(s) + 1
        hi = n - scores[::-1].index(s)
        target = math.ceil(p * n / 100)
        assert lo - 0.005 * n <= target <= hi + 0.005 * n


def test_seed_match_rate_within_two_percent(spark, folder):
    got = catalog.approx_seed_match_rate(spark, folder).first()
    seed_lines = spark.read.parquet(f"{folder}/seed_list.parquet").distinct()
    ids = catalog.standard_feature_table(spark, folder).select(F.col("device_id").alias("value"))
    seeds, matched = seed_lines.count(), seed_lines.join(ids, "value").count()
    assert abs(got.seeds - seeds) <= 0.02 * seeds
    assert abs(got.matched - matched) <= 0.02 * matched and got.matched <= got.seeds


def test_top_pairs_cover_every_pair_above_the_cut(spark, folder):
    exact = {(r.feature_a, r.feature_b): r.n for r in catalog.feature_pair_counts(spark, folder).collect()}
    got = {(r.feature_a, r.feature_b): r.n for r in catalog.approx_top_feature_pairs(spark, folder).collect()}
    c = sorted(exact.values(), reverse=True)[min(100, len(exact)) - 1]
    assert len(got) == min(100, len(exact))
    assert all(got[p] == exact[p] and exact[p] >= 0.98 * c for p in got)
    assert all(p in got for p, n in exact.items() if n >= 1.02 * c)


def test_feature_frequencies_estimate_is_exact(spark, folder):
    exact = {r.feature: (r.n, r.total) for r in catalog.feature_frequencies(spark, folder).collect()}
    approx = {r.feature: (r.n, r.total) for r in catalog.approx_feature_frequencies(spark, folder).collect()}
    assert approx == exact
