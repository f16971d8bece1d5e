"""Packed pieces must give back every document's token ids, within all limits."""

from __future__ import annotations

import random
import zlib
from array import array

import pytest
from tokenizers import Tokenizer

from likewise.llm.packing import Packer, encoder, pack_documents, tokenizer_file

TEXTS = ["The cat's  mat.\nNew line", "", None, " ", "  lead", "trail  ", "a\n b", "a \n\n b\tc", "x<|endoftext|> y  <|endoftext|>z",
         "é ü ö 　 z", "word " * 3000, "1234 567,89 -- %%% foo&&& bar", "\x1c a\x1cb \x85c", "\n", "a\r\n\r\n  b", "it's they'll"]


@pytest.fixture(scope="module")
def tokenizer_json():
    return tokenizer_file()


def test_encoder_equals_the_tokenizer(tokenizer_json):
    rng = random.Random(5)
    texts = [t or "" for t in TEXTS]
    texts += ["".join(rng.choice("ab .,'\n\t1é😀\xa0 ") for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts += [tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size())]
    want = [array("I", tokenizer.encode(t, add_special_tokens=False).ids).tobytes() for t in texts]
    run = encoder(tokenizer_json)
    assert run(texts) == want
    assert [run([t])[0] for t in texts[:50]] == want[:50]


def _check(rows, ids, tokens, segments):
    spans, sequences = {}, {}
    for r in rows:
        piece = array("I", ids[r.doc_id][r.start : r.start + r.length]).tobytes()
        assert r.ids_crc32 == zlib.crc32(piece) and r.doc_tokens == len(ids[r.doc_id])
        spans.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for found, size in [(spans[i], len(ids[i])) for i in ids] + [(s, None) for s in sequences.values()]:
        at = 0
        for start, length in sorted(found):
            assert start == at and length > 0
            at += length
        assert size is None and at <= tokens and len(found) <= segments or at == size
    return sequences


def test_round_trip_and_little_padding(documents, tokenizer_json):
    rng = random.Random(3)
    texts = TEXTS + [" ".join(rng.choice(["the", "cat", "sat."]) for _ in range(rng.randint(1, 900))) for _ in range(300)]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    rows = pack_documents(documents(texts).coalesce(1), tokenizer_json).collect()
    sequences = _check(rows, ids, 1024, 64)
    assert len(sequences) == -(-sum(map(len, ids.values())) // 1024)
    assert pack_documents(documents([]), tokenizer_json).collect() == []


def test_all_three_limits_hold():
    rng = random.Random(1)
    packer, placed, items = Packer(100, 4, 30, waiting=20), [], []
    for i in range(500):
        length = rng.randint(1, 250)
        items.append((length, rng.randint(0, length)))
        placed += packer.add(i, *items[-1])
    placed += packer.finish()
    load, spans = {}, {}
    for i, start, n, sequence, offset in placed:
        tokens, segments, loss = load.get(sequence, (0, 0, 0))
        assert offset == tokens and n > 0
        load[sequence] = tokens + n, segments + 1, loss + max(0, start + n - max(start, items[i][1]))
        spans.setdefault(i, []).append((start, n))
    assert all(t <= 100 and s <= 4 and b <= 30 for t, s, b in load.values())
    assert all(sum(n for _, n in spans[i]) == length for i, (length, _) in enumerate(items))
