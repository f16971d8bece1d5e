"""Language identification with string kernels.

Two texts are compared by the byte n-grams (one to three bytes) that occur in
both: the blended-spectrum presence kernel, normalised by the texts' own
counts. A few labelled texts serve as Nystroem landmarks, so a text becomes its
kernel values with these, and one-versus-rest kernel ridge regression on them
gives a score per language. Whole batches are scored by two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from likewise.llm.selection import limit_batches
from likewise.llm.words import slices, text_bytes

# The labelled texts to learn from, per language, and how many of them are landmarks.
SAMPLE = 400
LANDMARKS = 32
# Size of the n-gram vocabulary: those found in most landmarks.
GRAMS = 12_000
RIDGE = 1e-3
UNKNOWN = "und"
_ROWS = 512

_FOLD = np.full(256, 32, np.uint32)  # all but letters and bytes of non-ASCII characters read as a space
_FOLD[97:123] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def _codes(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes of the n-grams of each order with the rows they belong to."""
    data, bounds = text_bytes(pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), "")))
    data, rows = _FOLD[data], np.repeat(np.arange(len(column), dtype=np.int32), np.diff(bounds))
    yield data, rows
    pairs = data[:-1] << 8 | data[1:]
    same = rows[:-1] == rows[1:]
    yield pairs[same] + 256, rows[:-1][same]
    same = rows[:-2] == rows[2:]
    yield (pairs[:-1] << 8 | data[2:])[same] + 65792, rows[:-2][same]


def _presence(column: pa.Array, place: np.ndarray, grams: int) -> np.ndarray:
    """A 0/1 row per text over the vocabulary; column 0 gathers what is not in it and is cleared."""
    out = np.zeros((len(column), grams + 1), np.float32)
    flat = out.ravel()
    for codes, rows in _codes(column):
        flat[rows.astype(np.int64) * (grams + 1) + place[codes]] = 1
    out[:, 0] = 0
    return out


def _places(codes: np.ndarray) -> np.ndarray:
    place = np.zeros(65792 + (1 << 24), np.uint16)
    place[codes] = np.arange(1, len(codes) + 1)
    return place


@dataclass
class LanguageModel:
    """Landmarks as n-gram rows and the weights of their kernel values, a few MB whatever the corpus."""

    languages: list[str]
    codes: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, column: pa.Array, place: np.ndarray) -> np.ndarray:
        """One row per text, one column per language, about 1 for the right one and 0 for others."""
        return self._kernel(_presence(column, place, len(self.codes))) @ self.weights

    def _kernel(self, present: np.ndarray) -> np.ndarray:
        own = np.sqrt(np.maximum(present.sum(axis=1), 1))
        others = np.sqrt(np.maximum(self.landmarks.sum(axis=1), 1))
        shared = present @ self.landmarks.T.astype(np.float32)
        return np.hstack([shared / own[:, None] / others, np.ones((len(present), 1), np.float32)])


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Learn from labelled texts; of each language, the first ones become landmarks."""
    names = sorted(set(languages))
    column, labels = pa.array(texts, pa.large_string()), np.array([names.index(x) for x in languages], int)
    order = np.concatenate([np.flatnonzero(labels == k)[:LANDMARKS] for k in range(len(names))] or [np.zeros(0, int)])
    chosen = column.take(pa.array(order, pa.int64()))
    found = []
    for i in range(len(chosen)):
        found += [np.unique(codes) for codes, _ in _codes(chosen.slice(i, 1))]
    codes, n = np.unique(np.concatenate(found or [np.zeros(0, np.uint32)]), return_counts=True)
    codes = np.sort(codes[np.lexsort((codes, -n))[:GRAMS]])
    place = _places(codes)
    model = LanguageModel(names, codes, _presence(chosen, place, len(codes)).astype(np.uint8), np.zeros(0))
    if not names:
        return model
    kernel = np.vstack([
        model._kernel(_presence(column.slice(i, _ROWS), place, len(codes))) for i in range(0, len(column), _ROWS)
    ]).astype(float)
    # Ridge penalty in the landmarks' own kernel space: the Nystroem form of kernel ridge regression.
    penalty = np.zeros((kernel.shape[1], kernel.shape[1]))
    penalty[:-1, :-1] = model._kernel(model.landmarks.astype(np.float32))[:, :-1]
    penalty += np.eye(len(penalty)) * 1e-6
    targets = labels[:, None] == np.arange(len(names))
    model.weights = np.linalg.solve(kernel.T @ kernel + RIDGE * len(kernel) * penalty, kernel.T @ targets).astype(np.float32)
    return model


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit on at most ``sample`` texts of each language, drawn by a hash of doc_id.

    Rows with a null text or lang are not used. Languages are counted first, so
    that rare ones are taken whole and only about the sample reaches the driver.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return fit([], [])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("languages")), F.lit(1_000_000)) / 1_000_000
    rates = F.create_map(*[F.lit(x) for k, n in sorted(counts.items()) for x in (k, 2.0 * sample / n)])
    rows = labelled.withColumn("draw", draw).filter(F.col("draw") < rates[F.col("lang")]).collect()
    taken: dict[str, int] = {}
    texts, languages = [], []
    for r in sorted(rows, key=lambda r: (r["draw"], str(r["doc_id"]), r["text"])):
        taken[r["lang"]] = taken.get(r["lang"], 0) + 1
        if taken[r["lang"]] <= sample:
            texts.append(r["text"])
            languages.append(r["lang"])
    return fit(texts, languages)


def identify_languages(docs: DataFrame, model: LanguageModel, carried: Sequence[str] = ()) -> DataFrame:
    """Predict each document's language from its whole text.

    Returns doc_id, lang_pred (``und`` for a null text, one without a letter, or
    if nothing was learned), score (0 to 1) and the ``carried`` columns, one row
    per row of ``docs``.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # LANDMARKS x GRAMS bytes a language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        place = _places(model.codes)
        names = np.array([*model.languages, UNKNOWN], object)
        for whole in batches:
            for part in slices(whole):
                for i in range(0, part.num_rows, _ROWS):
                    batch = part.slice(i, _ROWS)
                    text = batch.column("text")
                    known = pc.fill_null(pc.match_substring_regex(text, r"\pL"), False).to_numpy(zero_copy_only=False)
                    best, score = np.full(len(text), len(names) - 1), np.zeros(len(text))
                    if model.languages and known.any():
                        scores = model.scores(text, place)
                        best = np.where(known, scores.argmax(axis=1), best)
                        score = np.where(known, scores.max(axis=1), 0).astype(float).clip(0, 1)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").cast(pa.int64()), pa.array(names[best], pa.string()), pa.array(score)]
                        + [batch.column(c) for c in carried],
                        ["doc_id", "lang_pred", "score", *carried],
                    )

    schema = StructType.fromDDL("doc_id bigint, lang_pred string, score double")
    others = [c for c in carried if c != "text"]
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", *others).mapInArrow(
        run, StructType([*schema, *(docs.schema[c] for c in carried)])
    )


def document_languages(spark, data_dir: str) -> DataFrame:
    """Languages of the documents table, learned from three quarters of it; the rest is marked as held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, learn_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
