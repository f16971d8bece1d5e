"""The corpus pipeline on a small table with known copies and junk."""

from __future__ import annotations

import random
import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parents[2]))

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect(spark, documents, scratch_dir):
    rng = random.Random(6)
    texts = [" ".join(f"{a}{rng.randint(0, 400)}" for a in rng.choices(["ka", "lo", "mi"], k=120)) for _ in range(60)]
    near = texts[0].split()
    near[50] = "changed"
    rows = [(i, t, "aa", f"s{i % 3}") for i, t in enumerate(texts)]
    rows += [(100, texts[1].replace(" ", "\n"), "aa", "s1"), (101, " ".join(near), "aa", "s2"), (102, "12 !!", None, None), (103, None)]
    documents(rows).write.parquet(f"{scratch_dir}/documents.parquet")
    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == columns
        docs = docs.checkpoint()
        kept[name] = {r.doc_id for r in docs.collect()}
    every = {r[0] for r in rows}
    assert kept["language"] == every - {102, 103}
    assert kept["exact_dedup"] == every - {102, 103, 100}
    assert kept["near_dedup"] == set(range(60))
    assert 45 <= len(kept["mixture"]) < 60
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in packed} == kept["mixture"]


def test_mixture_keeps_rows_without_ids(spark, documents, scratch_dir):
    docs = documents([(None if i % 2 else i, f"text {i} " * 20, "aa", f"s{i % 2}") for i in range(80)])
    kept = corpus_pipeline.mix(spark, docs, scratch_dir).collect()
    assert 66 <= len(kept) <= 72 and len({r.text for r in kept}) == len(kept)
    assert sum(r.doc_id is None for r in kept) >= 33


def test_one_row_of_each_text_stays(spark, documents, scratch_dir):
    rng = random.Random(8)
    a, b, c, d, e = (" ".join(f"w{rng.randint(0, 900)}" for _ in range(120)) for _ in range(5))
    near = " ".join([*e.split()[:-1], "changed"])
    # Loaded twice; without ids; one id for two texts, of which one is a copy or has no letter.
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, d), (4, e), (None, near), (4, "12 !!"), (None, "34")]
    docs = documents([(i, t, "aa", "s") for i, t in rows])
    docs = corpus_pipeline.keep_identified(spark, docs, scratch_dir).checkpoint()
    assert sorted(r.text for r in docs.collect()) == sorted([a, a, b, b, c, c, d, e, near])
    exact = corpus_pipeline.drop_copies(spark, docs, scratch_dir).checkpoint()
    assert sorted(r.text for r in exact.collect()) == sorted([a, b, c, d, e, near])
    for left in (exact, docs):
        kept = [r.text for r in corpus_pipeline.drop_near_copies(spark, left, scratch_dir).collect()]
        assert len(kept) == 5 and {a, b, c, d} < set(kept) <= {a, b, c, d, e, near}


def test_missing_languages_are_filled_in(spark, documents, scratch_dir):
    rng = random.Random(9)
    words = {"aa": ["kalo", "mika", "loka"], "bb": ["struv", "prent", "gurst"]}
    texts = [(lang, " ".join(rng.choices(words[lang], k=30))) for lang in ["aa", "bb"] * 40]
    docs = documents([(i, text, lang if i < 60 else None, "s") for i, (lang, text) in enumerate(texts)])
    got = corpus_pipeline.keep_identified(spark, docs, scratch_dir).collect()
    assert {r.doc_id: (r.lang, r.text) for r in got} == dict(enumerate(texts))


def test_scarce_languages_repeat(spark, documents, scratch_dir):
    docs = documents([(i, f"text {i} " * 10, "en" if i < 160 else "fr", "s") for i in range(200)])
    kept = [r.lang for r in corpus_pipeline.mix(spark, docs, scratch_dir).collect()]
    # English is due three quarters of 180 documents, French the rest: more than its 40.
    assert 134 <= kept.count("en") <= 135 and 44 <= kept.count("fr") <= 45


def test_documents_stay_when_no_language_is_known(spark, documents, scratch_dir):
    docs = documents([(i, f"text {i} é", None, "s") for i in range(20)] + [(20, "12 !!"), (21, None)])
    got = corpus_pipeline.keep_identified(spark, docs, scratch_dir)
    assert got.columns == docs.columns and sorted(got.collect()) == sorted(docs.where("doc_id < 20").collect())


def test_empty_tables_and_columns_of_any_name(spark, documents, scratch_dir):
    documents([]).write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/none").collect() == []
    docs = documents([(i % 9, f"text {i} " * 20, "aa", "s") for i in range(10)]).withColumn("_row", F.lit("x")).withColumn("others", F.lit(1))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir).checkpoint()
        assert docs.columns[-2:] == ["_row", "others"] and {r._row for r in docs.collect()} == {"x"}, name
