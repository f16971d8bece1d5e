"""The trie must equal one grown turn by turn from rebuilt conversations."""

from __future__ import annotations

import hashlib
import random
import zlib

from pyspark.sql import functions as F

from likewise.llm.prefix_trie import conversation_trie, prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string"


def grow(rows, base=lambda c: c, head=lambda c: 0) -> set[tuple]:
    """Rebuild every conversation and collect its prefixes."""
    own: dict = {}
    for conv, turn, role, text in rows:
        own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items() if c is not None}
    built = {c: tuple(own.get(base(c), [])[: head(c)] + turns[head(c) :]) for c, turns in own.items()}
    members: dict = {}
    for c, turns in built.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    out = set()
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        parents = {p[:-1] for p in members if p}
        ends = sorted(c for c in convs if len(built[c]) == len(prefix))
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        children = sum(len(p) == len(prefix) + 1 for p in below)
        out.add((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), children,
                 sum(p not in parents for p in below), saved, digest))
    return out


def rows_of(found) -> list[tuple]:
    return [tuple(r)[:8] for r in found.collect()]


def made_up_turns(n: int) -> list[tuple]:
    """Conversations made up for the test, many of which share their first turns."""
    rng = random.Random(4)
    rows = []
    for c in range(n):
        conv = c if c % 3 else 100 * rng.randrange(4) + rng.randrange(8)
        for turn in range(rng.choice([1, 2, 3, 7, 9])):
            rows.append((conv, rng.choice([turn, turn, None]), rng.choice(["user", "user", None]), rng.choice(["hi", "hi", "é 😀", "", None])))
    return rows + [(77, t, "user", "same") for t in range(4)] + [(5000 + c, t, "user", "same") for c in range(30) for t in range(4)]


def test_documents_equal_a_grown_trie(spark, scratch_dir):
    rows = made_up_turns(250)
    table = spark.createDataFrame(rows, TURNS).withColumn("depth", F.lit("x")).withColumn("head", F.lit(1))
    table.write.parquet(f"{scratch_dir}/conversations.parquet")
    want = grow(rows, lambda c: c - c % 100, lambda c: zlib.crc32(str(c).encode()) % 6)
    got = rows_of(conversation_trie(spark, scratch_dir))
    assert len(got) == len(want) and set(got) == want


def test_plain_conversations_and_turn_places(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "bot", "b"), (2, 0, "user", "a"), (2, 1, "bot", "c"), (None, 0, "user", "a"), (-5, None, None, None)]
    found = prefix_trie(spark.createDataFrame(rows, TURNS))
    assert set(rows_of(found)) == grow(rows)
    assert {(r.turn_conv_id, r.turn_place) for r in found.collect()} == {(None, None), (1, 1), (1, 2), (2, 2), (-5, 1)}
    assert prefix_trie(spark.createDataFrame([], TURNS)).collect() == []
