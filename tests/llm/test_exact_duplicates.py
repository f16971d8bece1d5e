"""Block naming against a dictionary of normalised texts."""

from __future__ import annotations

import hashlib
import re

import pytest

from likewise.llm.exact_duplicates import exact_duplicates


@pytest.mark.parametrize("block", [3, 4096])
def test_equals_grouping_by_text(documents, block):
    texts = ["a b", "a  b", "a\n\tb", " a b", "", None, " ", "\t\n", "abcdef" * 5, "abcdef" * 5, "abcdeg" + "abcdef" * 4,
             "abcdef" * 4 + "abcdeg", "a\xa0b", "é😀x" * 7, "é😀x" * 7, "A b", "x" * 9000, "x" * 9000, "x" * 8999 + "y", "abc", "abc "]
    rows = [(len(texts) - i, t) for i, t in enumerate(texts)]
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    same = {i: [j for j in plain if plain[j] == plain[i]] for i in plain}
    want = {
        (i, min(same[i]), len(same[i]), min(same[i]) == i, hashlib.sha256(plain[i].encode()).hexdigest()) for i in plain
    }
    got = exact_duplicates(documents(rows), block).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == want


def test_odd_rows(documents):
    assert exact_duplicates(documents([])).collect() == []
    got = exact_duplicates(documents([(None, "a"), (None, "b"), (2, "a"), (2, "a"), (1, "a")])).collect()
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in got) == [
        (0, None, 1, True), (0, None, 1, True), (1, 1, 2, True), (2, 1, 2, False)
    ]
