"""Ids must equal those of the tokenizers library for every text, and decode to it again."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from likewise.llm import byte_pairs
from likewise.llm.byte_pairs import ByteRules, Encoder, build_lexicon, character_classes, decode_ids, document_encodings, encode_texts
from likewise.llm.packing import tokenizer_file
from likewise.llm.transducer import Lexicon, _states, compile_lexicon

SIGNS = ["a", "b", " ", ".", "'", "s", "ll", "re", "\n", "\t", "1", "é", "😀", "\xa0", "　", "中", "<|endoftext|>", "٣", "\x1c"]
TEXTS = ["The cat's  mat.\nNew line", "", None, " ", "  lead", "trail  ", "a \n\n b\tc", "x<|endoftext|> y", "it's they'll'll ''ll ''re've",
         "word " * 3000, "a" * 5000, "1234 567,89 -- %%% foo&&& bar", "\x1c a\x1cb \x85c", "a\r\n\r\n  b", "'", "don't"]


@pytest.fixture(scope="module")
def tokenizer_json():
    return tokenizer_file()


@pytest.fixture(scope="module")
def tokenizer(tokenizer_json):
    return Tokenizer.from_str(tokenizer_json)


@pytest.mark.parametrize("piece_bytes", [1 << 20, 50])
def test_encoder_equals_the_tokenizer(monkeypatch, tokenizer_json, tokenizer, piece_bytes):
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choice(SIGNS) for _ in range(rng.randint(0, 30))) for _ in range(4000)]
    texts += [tokenizer.decode([i]) for i in range(0, tokenizer.get_vocab_size(), 7)]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 0x3000), rng.randrange(0x10000, 0x20000)])) for _ in range(40)) for _ in range(500)]
    monkeypatch.setattr(byte_pairs, "PIECE_BYTES", piece_bytes)
    rules = ByteRules(tokenizer_json)
    lexicon = Lexicon(compile_lexicon([b" the", b"a", b"'s", b" a", b"word", b" word"], rules.merge, character_classes(tokenizer_json)))
    got = Encoder(rules, lexicon)(pa.array(texts)).to_pylist()
    assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_lexicon_finds_exactly_its_words():
    rng = random.Random(2)
    words = sorted({bytes(rng.choice(b"abing") for _ in range(rng.randint(1, 7))) for _ in range(3000)})
    lexicon = Lexicon(compile_lexicon(words, lambda w: [len(w), w[0]], np.zeros(1)))
    asked = [*words, b"x", b"", b"a" * 30, *[w + b"z" for w in words[:50]], *[w[:-1] for w in words[:200]]]
    length = np.array([len(w) for w in asked])
    data = np.frombuffer(b"".join(asked) + b"\0", np.uint8)
    place = {w: i for i, w in enumerate(words)}
    assert lexicon.find(data, np.cumsum(length) - length, length).tolist() == [place.get(w, -1) for w in asked]
    assert lexicon.ids[lexicon.starts[5] : lexicon.starts[6]].tolist() == [len(words[5]), words[5][0]]
    assert len(_states([b"looking", b"talking"])[0]) == 10  # 15 without shared endings: both end in "king"
    assert Lexicon(compile_lexicon([], list, np.zeros(1))).find(data, np.array([0]), np.array([3])).tolist() == [-1]


def test_documents_round_trip(spark, documents, scratch_dir, tokenizer):
    table = documents([*TEXTS, "the same", "the same"]).withColumn("ids", F.lit(1)).withColumn("n", F.lit(2))
    table.write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in document_encodings(spark, scratch_dir).collect()}
    for doc_id, text in enumerate([*TEXTS, "the same", "the same"]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False))]
        assert got[doc_id] == (len(ids), *want)


def test_any_ids_decode_like_the_tokenizer(spark, tokenizer_json, tokenizer):
    rng = random.Random(3)
    rows = [(i, [rng.randrange(50257) for _ in range(rng.randint(0, 9))]) for i in range(300)]
    table = spark.createDataFrame([*rows, (300, None), (301, [5, 60000, -1, None])], "i int, ids array<int>")
    got = {r.i: r.text for r in decode_ids(table, tokenizer_json).collect()}
    assert all(got[i] == tokenizer.decode(ids, skip_special_tokens=False) for i, ids in rows)
    assert got[300] == "" and got[301] == tokenizer.decode([5])


def test_no_rows_and_other_columns(documents, tokenizer_json):
    none = documents([])
    assert encode_texts(none, tokenizer_json, build_lexicon(none, tokenizer_json)).collect() == []
    rows = documents([(1, "a b", "en", "x"), (1, "a b", "en", "x"), (None, None)])
    encoded = encode_texts(rows, tokenizer_json, build_lexicon(rows, tokenizer_json), ids="a.b")
    assert encoded.columns == ["doc_id", "lang", "source", "n_chars", "a.b"] and encoded.count() == 3
