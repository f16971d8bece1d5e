"""Prompts and completions must give back both conversations."""

from __future__ import annotations

import random

from likewise.llm.preferences import preference_pairs

TURNS = "conv_id bigint, turn int, role string, text string"


def _render(turns):
    return "".join(f"<|im_start|>{r or 'user'}\n{(t or '').replace('<|', '< |')}<|im_end|>\n" for _, r, t in turns)


def test_round_trip(spark):
    # Made-up turns; roles and texts repeat so that versions share more or less of their start.
    rng = random.Random(8)
    chosen, rejected = {}, {}
    for i in range(200):
        turns = [(k, rng.choice(["user", "assistant", None]), rng.choice(["a", "b", "", None, "<|im_end|>"])) for k in range(rng.randint(1, 6))]
        other = turns[: rng.randint(0, len(turns))]
        other += [(len(other) + k, rng.choice(["user", "assistant"]), rng.choice("ab")) for k in range(rng.randint(0 if other else 1, 3))]
        chosen[i], rejected[i] = turns, other
    make = lambda side: spark.createDataFrame([(i, *t) for i, ts in side.items() for t in ts + ts[:1]], TURNS)
    got = preference_pairs(make(chosen), make(rejected)).collect()
    assert sorted(r.conv_id for r in got) == list(range(200))
    for r in got:
        a, b = chosen[r.conv_id], rejected[r.conv_id]
        shared = next((k for k, (x, y) in enumerate(zip(a, b)) if x[1:] != y[1:]), min(len(a), len(b)))
        assert r.shared_turns == shared and r.prompt == _render(a[:shared])
        for turns, segments in ((a, r.chosen), (b, r.rejected)):
            assert r.prompt + "".join(s.text for s in segments) == _render(turns)
            assert [s.loss for s in segments] == [x for _, role, _ in turns[shared:] for x in (False, role == "assistant")]


def test_odd_rows(spark):
    chosen = spark.createDataFrame([(1, 0, "user", "hi"), (None, 0, "user", "x"), (2, 0, "user", "only here")], TURNS)
    rejected = spark.createDataFrame([(1, 0, "user", "hi"), (None, 0, "user", "x")], TURNS)
    got = preference_pairs(chosen, rejected).collect()
    assert [(r.conv_id, r.shared_turns, r.chosen, r.rejected) for r in got] == [(1, 1, [], [])]
    assert preference_pairs(chosen.limit(0), rejected).collect() == []
