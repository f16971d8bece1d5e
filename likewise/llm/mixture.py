"""Mixing sources to target weights by hierarchical token budgets.

The budget runs down a tree of column values (domain, language, source, ...) in
proportion to the weights of siblings. A node that cannot use its share, even
with its documents repeated for ``max_epochs``, leaves the rest to its
siblings; only what a whole family cannot use goes back to the family's own
siblings. Each leaf then takes whole epochs and a prefix of one more, every
epoch in its own seeded order.

The tree has one row per source and is worked out on the driver. Documents
never are: prefixes come from token counts per hash range, so a source that
holds a third of all rows is summed by many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from likewise.config import checkpoint_root

# Hash ranges per source and epoch; one of them is ordered document by document.
RANGES = 4096

Path = tuple[str | None, ...]


def budgets(supply: Mapping[Path, int], weights: Mapping[Path, float], budget: float, max_epochs: int) -> dict[Path, float]:
    """Tokens to take from each leaf. ``supply`` has the tokens of every leaf, by its path.

    ``weights`` has relative weights by path of any node; a node that it does
    not name has weight 1. Nothing is taken from nodes of weight 0.
    """
    if any(w < 0 for w in weights.values()):
        raise ValueError("weights must not be negative")

    def capacity(node: Path) -> float:
        below = children.get(node)
        own = sum(map(capacity, below)) if below else supply[node] * max_epochs
        return own if weights.get(node, 1) > 0 or not node else 0

    def share(node: Path, amount: float) -> None:
        below = children.get(node)
        if not below:
            out[node] = amount
            return
        open_, left = {c: room[c] for c in below}, amount
        while open_:
            total = sum(weights.get(c, 1) for c in open_)
            full = [c for c, most in open_.items() if total == 0 or most <= left * weights.get(c, 1) / total]
            if not full:
                for c in open_:
                    share(c, left * weights.get(c, 1) / total)
                return
            for c in full:
                given = min(open_.pop(c), left)
                share(c, given)
                left -= given

    children: dict[Path, list[Path]] = {}
    for leaf in sorted(supply, key=lambda p: tuple((x is not None, x or "") for x in p)):
        for depth in range(len(leaf)):
            family = children.setdefault(leaf[:depth], [])
            if leaf[: depth + 1] not in family[-1:]:
                family.append(leaf[: depth + 1])
    room = {node: capacity(node) for family in children.values() for node in family}
    out: dict[Path, float] = {}
    if supply:
        share((), min(budget, sum(room[c] for c in children[()])))
    return out


def words(text: str = "text") -> Column:
    """Number of words of a text column, the default token count."""
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]++"))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[str],
    weights: Mapping[Path, float],
    share: float = 0.8,
    max_epochs: int = 1,
    seed: int = 17,
    tokens: Column | None = None,
) -> DataFrame:
    """Choose documents so that token counts follow the target weights.

    ``levels`` names the tree's columns from the top, null being a value like
    any other; ``share`` is the budget as a part of all tokens. Returns doc_id,
    the levels, n_tokens and epoch (0, 1, ...), one row per document and epoch
    that takes it. A prefix never exceeds its budget, so each source stays below
    its target by less than one document. Documents without tokens are taken
    with whatever precedes them in the order. Repeated rows count as often as
    they occur, and rows without a doc_id are ordered like any other value.
    """
    checkpoint_root(docs.sparkSession)
    tokens = words() if tokens is None else tokens
    leaf = [F.col(c).cast("string").alias(f"level_{i}") for i, c in enumerate(levels)]
    names = [f"level_{i}" for i in range(len(levels))]
    counted = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), *leaf, tokens.cast("bigint").alias("n_tokens")).checkpoint()
    supply = {tuple(r[:-1]): r[-1] for r in counted.groupBy(*names).agg(F.sum("n_tokens")).collect()}
    target = budgets(supply, weights, share * sum(supply.values()), max_epochs)
    rows = [
        (*path, k, i, float(target[path] - i * n))
        for k, (path, n) in enumerate(supply.items())
        for i in range(max_epochs)
        if target[path] > i * n or not n
    ]
    schema = ", ".join([*(f"{n}_ string" for n in names), "leaf int", "epoch int", "quota double"])
    quotas = docs.sparkSession.createDataFrame(rows, schema)  # one row per source and epoch
    same = F.lit(True)
    for n in names:
        same = same & F.col(n).eqNullSafe(F.col(f"{n}_"))
    order = F.xxhash64(F.lit(seed), "epoch", F.coalesce("doc_id", F.lit(-1)))
    dealt = (
        counted.join(F.broadcast(quotas), same)
        .withColumn("order", order)
        .withColumn("range", F.shiftrightunsigned("order", 52).cast("int"))
    )
    sums = dealt.groupBy("leaf", "epoch", "range").agg(F.sum("n_tokens").alias("_sum"), F.first("quota").alias("_quota"))
    before = Window.partitionBy("leaf", "epoch").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    # The range in which the budget ends, and what of it is left there: one row per source and epoch.
    edge = (
        sums.filter("_before + _sum > _quota AND _before <= _quota")
        .groupBy("leaf", "epoch")
        .agg(F.min("range").alias("edge"), F.min_by(F.col("_quota") - F.col("_before"), "range").alias("left"))
    )
    marked = dealt.join(F.broadcast(edge), ["leaf", "epoch"], "left")
    out = ["doc_id", *names, "n_tokens", "epoch"]
    inside = Window.partitionBy("leaf", "epoch").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    last = marked.filter("range = edge").withColumn("_sum", F.sum("n_tokens").over(inside)).filter("_sum <= left")
    chosen = marked.filter("edge IS NULL OR range < edge").select(*out).union(last.select(*out))
    return chosen.withColumnsRenamed({n: c for n, c in zip(names, levels, strict=True)})


def document_mixture(spark, data_dir: str) -> DataFrame:
    """A mixture of the documents table: half English, the rest shared by the other languages, sources alike."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs, ["lang", "source"], {("en",): 3.0}, share=0.8, max_epochs=4)
