"""Edited texts and neighbours against a plain loop; likeness tells an edit from another text."""

from __future__ import annotations

import hashlib
import random

import pytest

from likewise.llm.fingerprints import fingerprint_documents, with_following


def _expected(rows):
    rows = sorted((i, t or "") for i, t in rows)
    for k, (i, text) in enumerate(rows):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + rows[(k + 1) % len(rows)][1][:cut]
        yield i, len(text), hashlib.sha256(edited.encode()).hexdigest()


def test_edits_and_likeness(documents):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnoprstué", k=rng.randint(2, 9))) for _ in range(3000)]
    rows = [(i * i * 7 - 50, " ".join(rng.choices(words, k=rng.randint(50, 600)))) for i in range(300)]
    rows += [(10**15, None), (10**15 + 1, ""), (10**15 + 2, "é😀é😀é"), (-(10**17), "x" * 100_000), (10**15 + 9, rows[0][1])]
    got = fingerprint_documents(documents(rows)).collect()
    assert {(r.doc_id, r.n_chars, r.edited_sha256) for r in got} == set(_expected(rows)) and len(got) == len(rows)
    same = {r.doc_id: r.fingerprint for r in got}
    assert same[10**15 + 9] == same[-50]
    prose = [r for r in got if 0 < r.doc_id < 10**14]
    assert all(0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1 for r in got)
    assert sum(r.near_edited > r.near_next for r in prose) > 0.97 * len(prose)


@pytest.mark.parametrize("range_rows", [1, 3, 1000])
def test_ranges_do_not_matter(documents, range_rows):
    rows = [(i * 3 + (i > 200) * 10**12, str(i)) for i in range(400)]
    got = {r.doc_id: r.following for r in with_following(documents(rows), range_rows).collect()}
    assert got == {rows[k][0]: rows[(k + 1) % 400][1] for k in range(400)}


def test_odd_tables(documents):
    assert fingerprint_documents(documents([])).collect() == []
    alone = fingerprint_documents(documents([(5, "abcdefgh")])).first()
    assert alone.edited_sha256 == hashlib.sha256(b"abcdefab").hexdigest() and alone.near_next == 1
    got = fingerprint_documents(documents([(None, "abc"), (2, "abcd"), (2, "abcd")])).collect()
    assert sorted((r.doc_id or 0, r.near_next) for r in got) == [(0, None), (2, 1.0), (2, 1.0)]


def test_short_texts_and_ends_count(documents):
    texts = ["cat", "dog", "bird", "fish", "abcdefgh", "abcdefgx"]
    got = {r.fingerprint for r in fingerprint_documents(documents(texts)).collect()}
    assert len(got) == len(texts)
