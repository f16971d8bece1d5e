"""The manifest must equal one built by plain loops over small tables."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from likewise.llm.manifest import document_manifest, fold_proof, merkle_manifest, proof_digest, row_digest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(doc_id, text, lang, source, n_chars) -> str:
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The root of a tree and each leaf's steps (slot, siblings)."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for leaf, place in enumerate(at):
            run, slot = runs[place // fanout], place % fanout
            steps[leaf].append((slot, run[:slot] + run[slot + 1 :]))
            at[leaf] = place // fanout
        nodes = [sha("".join(run)) for run in runs]
    return nodes[0], steps


def expected(rows, fanout=2) -> dict:
    """doc_id -> (leaf, subroot, root, digest of the proof, folded root of the altered row)."""
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0)) for lang in langs]
    trees = [climb([leaf_of(*r) for r in group], fanout) for group in groups]
    root, tops = climb([t[0] for t in trees], fanout)
    out = {}
    for group, (subroot, steps), top in zip(groups, trees, tops, strict=True):
        for r, own in zip(group, steps, strict=True):
            digest = leaf_of(*r)
            if zlib.crc32(str(r[0]).encode()) % 7 == 0 and r[4] is not None:
                digest = leaf_of(*r[:4], r[4] + 1)
            for slot, others in own + top:
                digest = sha("".join(others[:slot] + [digest] + others[slot:]))
            out[r[0]] = (leaf_of(*r), subroot, root, sha("".join(d for _, others in own + top for d in others)), digest)
    return out


ROWS = [(7 * i % 101, f"text {i} é" * (i % 4), ["en", "de", None, "é", "z"][min(i % 9, 4)], "web" if i % 5 else None) for i in range(60)]
ODD = [(200, None, "one", None), (201, "", "", "x"), (202, "a" * 100_000, "en", "web")]


@pytest.mark.parametrize("rows", [ROWS + ODD, ROWS[:1], [(3, "a", "en", None), (4, "a", "en", None)]])
def test_documents_equal_plain_loops(spark, documents, scratch_dir, rows):
    table = documents(rows)
    table.withColumn("tree", F.lit(1)).withColumn("digest", F.lit("x")).write.parquet(f"{scratch_dir}/documents.parquet")
    want = expected([tuple(r) for r in table.collect()])
    got = {r.doc_id: r for r in document_manifest(spark, scratch_dir).collect()}
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) for i, r in got.items()} == want
    assert all(r.verified == (r.folded_root == r.root) for r in got.values())


@pytest.mark.parametrize("fanout", [3, 4])
def test_wider_runs(documents, fanout):
    table = documents(ROWS)
    digest = row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    found = merkle_manifest(table, digest, "lang", "doc_id", fanout=fanout)
    rows = found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")), fold_proof(F.col("leaf"), F.col("proof")))
    want = expected([tuple(r) for r in table.collect()], fanout)
    for r in rows.collect():
        assert tuple(r)[1:5] == want[r.doc_id][:4] and r[5] == r.root


def test_null_and_repeated_ids_and_no_rows(documents):
    digest = row_digest(F.col("doc_id"), F.col("text"))
    rows = documents([(None, "a"), (None, "a"), (None, "b"), (5, "c"), (5, "c")])
    found = merkle_manifest(rows, digest, "lang", "doc_id")
    assert found.count() == 5 and found.where(fold_proof(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert merkle_manifest(documents([]), digest, "lang", "doc_id").collect() == []
