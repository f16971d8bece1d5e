"""Toxicity categories by a classifier chain.

Categories are predicted one after the other by linear models on the words of a
text and their stems. Each later model also sees the probabilities of the
earlier categories. For training, these come from models that did not see the
document (out-of-fold), so that they look like those of new documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.llm.selection import limit_batches
from likewise.llm.words import letter_terms, slices

# Labelled documents to learn from, drawn by a hash of doc_id.
SAMPLE = 6_000
# Terms a model uses: those most associated with its category.
TERMS = 400
FOLDS = 4
_MIN_DOCS = 4
_RIDGE = 0.3


@dataclass
class Link:
    """One model of the chain; ``weights``: terms, then earlier categories, then a constant."""

    terms: np.ndarray
    weights: np.ndarray
    threshold: float = 0.5


def _term_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The terms that occur in several texts, ascending, and all (term number, row) pairs of these."""
    terms, rows, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)], 0
    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"])):
        t, r = letter_terms(part.column(0))
        order = np.lexsort((r, t))
        t, r = t[order], r[order]
        fresh = np.ones(len(t), bool)
        fresh[1:] = (t[1:] != t[:-1]) | (r[1:] != r[:-1])
        terms.append(t[fresh])
        rows.append((r[fresh] + at).astype(np.int32))
        at += part.num_rows
    terms, rows = np.concatenate(terms), np.concatenate(rows)
    known, number, n = np.unique(terms, return_inverse=True, return_counts=True)
    frequent = n >= _MIN_DOCS
    kept = frequent[number]
    return known[frequent], (np.cumsum(frequent) - 1)[number[kept]], rows[kept]


def _matrix(terms: np.ndarray, wanted: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """0/1 matrix of which wanted (sorted) terms occur in which rows."""
    out = np.zeros((n, len(wanted)), np.float32)
    if len(wanted):
        at = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
        hit = wanted[at] == terms
        out[rows[hit], at[hit]] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(known: np.ndarray, at: np.ndarray, rows: np.ndarray, earlier: np.ndarray, y: np.ndarray, use: np.ndarray) -> Link:
    """Logistic regression by Newton's method on the documents in ``use``."""
    n = np.bincount(at, use[rows], minlength=len(known))
    hits = np.bincount(at, (y * use)[rows], minlength=len(known))
    base = y[use].mean()
    surplus = (hits - n * base) / np.sqrt(n * base * (1 - base) + 1)
    frequent = np.flatnonzero(n >= _MIN_DOCS)
    wanted = np.sort(frequent[np.argsort(-np.abs(surplus[frequent]), kind="stable")[:TERMS]])
    x = np.hstack([_matrix(at, wanted, rows, len(y)), earlier, np.ones((len(y), 1))])[use].astype(np.float32)
    w = np.zeros(x.shape[1])
    for _ in range(12):
        p = _sigmoid(x @ w)
        gradient = x.T @ (p - y[use]) + _RIDGE * w
        curve = (x * (p * (1 - p))[:, None].astype(np.float32)).T @ x + np.eye(len(w)) * _RIDGE
        w -= np.linalg.solve(curve, gradient)
    return Link(known[wanted], w)


def _apply(link: Link, terms: np.ndarray, rows: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    x = np.hstack([_matrix(terms, link.terms, rows, len(earlier)), earlier, np.ones((len(earlier), 1))])
    return _sigmoid(x @ link.weights)


def _best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The cut with the best F1, but never below an even chance: rather miss a text than flag a clean one."""
    order = np.argsort(-p, kind="stable")
    p, hits = p[order], np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(p) + 1) + y.sum())
    f1[:-1][p[:-1] == p[1:]] = 0
    k = int(f1.argmax())
    return max(0.5, float((p[k] + (p[k + 1] if k + 1 < len(p) else 0)) / 2))


def fit_chain(texts: list[str], labels: np.ndarray) -> list[Link]:
    """Learn one model per column of ``labels`` (0 or 1), in order."""
    column = pa.array(texts, pa.large_string())
    known, at, rows = _term_sets(column)
    n = len(texts)
    fold, earlier, chain = np.arange(n) % FOLDS, np.zeros((n, 0)), []
    for y in labels.T.astype(float):
        if n == 0 or y.min() == y.max():
            constant = np.zeros(earlier.shape[1] + 1)
            constant[-1] = 30.0 if n and y[0] else -30.0
            link, held = Link(np.zeros(0, np.uint64), constant), np.full(n, float(n and y[0]))
        else:
            held = np.zeros(n)
            for k in range(FOLDS):
                out = fold == k
                part = _fit(known, at, rows, earlier, y, ~out) if 0 < y[~out].mean() < 1 else None
                held[out] = _apply(part, known[at], rows, earlier)[out] if part else y.mean()
            link = _fit(known, at, rows, earlier, y, np.ones(n, bool))
            link.threshold = _best_threshold(held, y)
        chain.append(link)
        earlier = np.hstack([earlier, held[:, None]])
    return chain


def learn_categories(docs: DataFrame, labels: DataFrame, categories: Sequence[str], sample: int = SAMPLE) -> list[Link]:
    """Fit the chain on at most ``sample`` labelled documents; ``labels`` has doc_id and 0/1 categories.

    Rows without a text, an id or one of the labels are not used.
    """
    labels = labels.select("doc_id", *categories).dropna()
    draw = F.xxhash64("doc_id", F.lit("categories"))
    drawn = labels.orderBy(draw, "doc_id").limit(sample)
    # At most ``sample`` small rows.
    rows = docs.select("doc_id", "text").dropna().join(F.broadcast(drawn), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return fit_chain([r["text"] for r in rows], np.array([[r[c] for c in categories] for r in rows]).reshape(-1, len(categories)))


def predict_categories(docs: DataFrame, chain: list[Link], categories: Sequence[str]) -> DataFrame:
    """Score every whole text: doc_id, then per category a boolean and its probability (``<name>_score``).

    A null text is empty. One row comes back per row of ``docs``.
    """
    limit_batches(docs.sparkSession)
    schema = "doc_id bigint, " + ", ".join(f"{c} boolean, {c}_score double" for c in categories)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in slices(whole):
                for i in range(0, part.num_rows, 4096):
                    batch = part.slice(i, 4096)
                    terms, rows = letter_terms(batch.column("text"))
                    earlier, columns = np.zeros((batch.num_rows, 0)), [batch.column("doc_id")]
                    for link in chain:
                        p = _apply(link, terms, rows, earlier)
                        earlier = np.hstack([earlier, p[:, None]])
                        columns += [pa.array(p >= link.threshold), pa.array(p)]
                    names = ["doc_id", *(x for c in categories for x in (c, f"{c}_score"))]
                    yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, schema)


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Low quality, then toxicity, of every document, learned from the labels table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").withColumn("low_quality", 1 - F.col("quality"))
    categories = ["low_quality", "toxic"]
    found = predict_categories(docs, learn_categories(docs, labels, categories), categories)
    return found.select("doc_id", "toxic", "toxic_score", "low_quality", "low_quality_score")
