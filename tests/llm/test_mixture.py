"""Budgets worked by hand, and the choice of documents against a plain loop."""

from __future__ import annotations

import pytest

from likewise.llm.mixture import budgets, mix_sources


def test_shortage_goes_to_siblings_before_ancestors():
    supply = {("web", "en", "a"): 10, ("web", "en", "b"): 1000, ("web", "fr", "c"): 1000, ("books", "en", "d"): 1000}
    got = budgets(supply, {}, 800, 1)
    # web and books get 400 each, en and fr of web 200 each; what a lacks goes to b alone.
    assert got == {("web", "en", "a"): 10, ("web", "en", "b"): 190, ("web", "fr", "c"): 200, ("books", "en", "d"): 400}
    got = budgets(supply | {("books", "en", "d"): 100}, {("web", "fr"): 3}, 800, 1)
    assert got[("books", "en", "d")] == 100 and got[("web", "fr", "c")] == pytest.approx(525)
    assert sum(got.values()) == pytest.approx(800)


def test_weights_of_zero_and_budgets_beyond_supply():
    supply = {("a",): 100, ("b",): 100, (None,): 50}
    assert budgets(supply, {("a",): 0}, 1000, 2) == {("a",): 0, ("b",): 200, (None,): 100}
    assert budgets({}, {}, 10, 1) == {}
    with pytest.raises(ValueError):
        budgets(supply, {("a",): -1}, 10, 1)


def test_documents_follow_the_budgets(documents):
    rows = [(i, "w " * (i % 13), "en" if i % 3 else None, f"s{min(i % 20, 3)}") for i in range(3000)]
    docs = documents(rows)
    got = mix_sources(docs, ["lang", "source"], {("en",): 3.0}, share=0.5, max_epochs=2).collect()
    supply = {}
    for i, _, lang, source in rows:
        supply[(lang, source)] = supply.get((lang, source), 0) + i % 13
    target = budgets(supply, {("en",): 3.0}, 0.5 * sum(supply.values()), 2)
    taken = {}
    for r in got:
        assert r.n_tokens == r.doc_id % 13
        taken[(r.lang, r.source)] = taken.get((r.lang, r.source), 0) + r.n_tokens
    assert {k: target[k] - 13 < v <= target[k] + 1e-6 for k, v in taken.items()} == dict.fromkeys(supply, True)
    assert len({(r.doc_id, r.epoch) for r in got}) == len(got)
    first = {r.doc_id for r in got if r.epoch == 0}
    assert {r.doc_id for r in got if r.epoch == 1} <= first
    again = mix_sources(docs.repartition(7), ["lang", "source"], {("en",): 3.0}, share=0.5, max_epochs=2).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, got), key=repr)
    assert mix_sources(docs.limit(0), ["lang"], {}).collect() == []
