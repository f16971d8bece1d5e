"""Near-duplicate groups against all pairs compared by brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from likewise.llm.near_duplicates import _parities, near_duplicate_groups


def _set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def _expected(rows, size):
    sets = {i: _set(t, size) for i, t in rows}
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for x in ids:
        for y in ids:
            if x < y and sets[x] and 100 * len(sets[x] & sets[y]) >= 80 * len(sets[x] | sets[y]):
                a, b = sorted((find(x), find(y)))
                group[b] = a
    return {(i, len(sets[i]), find(i), find(i) == i) for i in sets}


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_brute_force(documents, size):
    rng = random.Random(size)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = [rng.choice(vocabulary) for _ in range(60)]
    rows = []
    for _ in range(40):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(30, 120))]
        if rng.random() < 0.4:
            base = passage + base
        rows.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 12))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append("\n".join(copy).upper())
    rows += [None, "", " \t ", "one", "One", "one two", "É a", "é a", "a\x00b c", "x " * 3000, "x " * 2999, " a b"]
    rng.shuffle(rows)
    numbered = list(enumerate(rows))
    got = {tuple(r) for r in near_duplicate_groups(documents(numbered), size).collect()}
    assert got == _expected(numbered, size)


def test_parities_differ_no_more_than_the_sets():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64)) for n in (1, 5, 300, 4000)]
    sets += [np.union1d(s[: len(s) // 2], sets[1]) for s in sets] + [sets[0]] * 1500
    bits = _parities(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    assert bits.shape == (len(sets), 16) and (bits[8:] == bits[0]).all()
    for i in range(8):
        for j in range(8):
            apart = int(np.bitwise_count(bits[i] ^ bits[j]).sum())
            union = len(set(sets[i].tolist()) ^ set(sets[j].tolist()))
            assert apart <= union and (union > 40 or union - apart < 6)


def test_empty_table_and_missing_ids(documents):
    assert near_duplicate_groups(documents([])).collect() == []
    got = near_duplicate_groups(documents([(None, "a b c d e f"), (3, "a b c d e f"), (1, "a b c d e f")])).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [(0, None, True), (1, 1, True), (3, 1, False)]
