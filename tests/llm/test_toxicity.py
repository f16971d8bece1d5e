"""The chain on made-up texts: insults are invented words, and rudeness depends on the first category."""

from __future__ import annotations

import random

from likewise.llm.toxicity import learn_categories, predict_categories


def _rows(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"w{rng.choice('abcdefgh')}{rng.choice('xyz')}" for _ in range(rng.randint(5, 80))]
        loud, rude = rng.random() < 0.3, rng.random() < 0.2
        if loud:
            words[0] = "hooray!"
        if rude:
            words[-1] = rng.choice(["Grumbleo", "grumblea,", "zork.", "grumbleix"])
        rows.append((i, " ".join(words), int(loud), int(rude)))
    return rows


def test_held_out_accuracy(spark, documents):
    train, test = _rows(1500, 1), _rows(600, 2)
    labels = spark.createDataFrame([(i, a, b) for i, _, a, b in train], "doc_id bigint, loud int, rude int")
    chain = learn_categories(documents([r[:2] for r in train]), labels, ["loud", "rude"])
    got = {r.doc_id: r for r in predict_categories(documents([r[:2] for r in test]), chain, ["loud", "rude"]).collect()}
    assert sum(got[i].loud == bool(a) and got[i].rude == bool(b) for i, _, a, b in test) >= 0.99 * len(test)


def test_odd_rows_and_missing_classes(spark, documents):
    docs = documents([(1, None), (None, "zork"), (3, ""), (3, ""), (4, "a " * 50_000)])
    labels = spark.createDataFrame([(1, 0), (3, 0), (None, 1), (4, None)], "doc_id bigint, rude int")
    for known in (labels, labels.limit(0)):
        got = predict_categories(docs, learn_categories(docs, known, ["rude"]), ["rude"]).collect()
        assert len(got) == 5 and not any(r.rude for r in got)
    assert predict_categories(documents([]), learn_categories(docs, labels, ["rude"]), ["rude"]).collect() == []
