"""Held-out accuracy on made-up languages, and defined answers for odd texts."""

from __future__ import annotations

import random

import pytest

from likewise.llm.languages import fit, identify_languages, learn_languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["str", "eng", "olk", "umt"], "cc": ["één", "où", "çais", "eau"]}


def _text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    rows = [(_text(rng, lang, rng.randint(3, 60)), lang) for lang in SYLLABLES for _ in range(60)]
    return fit([t for t, _ in rows], [lang for _, lang in rows])


def test_accuracy_on_new_texts(documents, model):
    rng = random.Random(2)
    rows = [(i, _text(rng, lang, rng.randint(3, 200)).title(), lang) for i, lang in enumerate(list(SYLLABLES) * 100)]
    got = {r.doc_id: r for r in identify_languages(documents(rows), model).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].lang_pred == lang for i, _, lang in rows) >= 0.98 * len(rows)


def test_odd_texts_and_training_rows(documents, model):
    docs = documents([(1, None), (2, ""), (3, "12 -- 3\n"), (None, "ka lo"), (5, "ka " * 100_000), (5, "ka " * 100_000)])
    got = sorted((r.doc_id or 0, r.lang_pred) for r in identify_languages(docs, model).collect())
    assert got == [(0, "aa"), (1, "und"), (2, "und"), (3, "und"), (5, "aa"), (5, "aa")]
    assert identify_languages(documents([]), model).collect() == []
    nothing = learn_languages(documents([(1, "ka", None), (2, None, "aa")]))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}
    learned = learn_languages(documents([(i, _text(random.Random(i), "aa" if i % 9 else "bb", 20), "aa" if i % 9 else "bb") for i in range(90)]))
    assert learned.languages == ["aa", "bb"]
