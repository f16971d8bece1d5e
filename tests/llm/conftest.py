"""Reference computations and tables shared by the tests of text preparation."""

from __future__ import annotations

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def documents(spark):
    """Build a documents table from texts or (doc_id, text, lang, source) rows."""

    def build(rows):
        full = []
        for i, r in enumerate(rows):
            r = r if isinstance(r, tuple) else (i, r)
            r = r + (None, None)[: 4 - len(r)] if len(r) < 4 else r
            full.append((*r, None if r[1] is None else len(r[1])))
        return spark.createDataFrame(full, DOCS)

    return build
