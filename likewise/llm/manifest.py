"""Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

Rows are the leaves of one tree per group (a language, say), and the groups'
roots are the leaves of a tree on top. A level is one table of nodes. Each node
finds the others of its run by an equijoin on computed places, and the first
node of a run emits the parent, so a level costs one join and the tables halve
in size. Proofs are then handed down from parents to children. No run, level or
proof is ever gathered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likewise.config import run_dir
from likewise.operators.joins import lookup_join
from likewise.operators.ranking import with_position

_PROOF = "array<struct<slot:int,siblings:binary>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values in order, each as ``-`` if null, else its length in bytes, ``:`` and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and a proof lead to."""

    def parent(digest: Column, step: Column) -> Column:
        others, before = _hex(step["siblings"]), step["slot"] * 64
        return F.sha2(F.concat(F.substring(others, F.lit(1), before), digest, F.substring(others, before + 1, F.length(others))), 256)

    return F.aggregate(proof, leaf, parent)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's sibling digests as hex text, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: _hex(step["siblings"])), ""), 256)


def _sibling(place: Column, offset: int, fanout: int) -> Column:
    """The place of the node ``offset`` slots further on in the same run, counted in a circle."""
    return place.bitwiseXOR(F.lit(1)) if fanout == 2 else place - place % fanout + (place + offset) % fanout


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add each node's slot in its run and the digests of the run's other nodes, left to right."""
    level = nodes.where("nodes > 1").withColumn("slot", (F.col("place") % fanout).cast("int"))
    offsets = range(1, fanout)
    for offset in offsets:
        others = nodes.select("tree", F.col("place").alias("_at"), F.col("digest").alias(f"_digest{offset}"))
        level = level.withColumn("_at", _sibling(F.col("place"), offset, fanout)).join(others, ["tree", "_at"], "left")
    found = F.array(*[F.col(f"_digest{offset}") for offset in offsets])
    before, after = F.slice(found, fanout - F.col("slot"), F.col("slot")), F.slice(found, F.lit(1), fanout - 1 - F.col("slot"))
    siblings = F.unhex(F.array_join(F.concat(before, after), ""))
    return level.select("tree", "place", "nodes", "digest", "slot", siblings.alias("siblings"))


def _climb(leaves: DataFrame, fanout: int, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Build trees from leaves (tree, place, nodes, digest); ``nodes`` is the number of nodes on the tree's level.

    Returns the levels from the leaves up, and the roots (tree, height, digest).
    """
    spark = leaves.sparkSession
    levels, roots, nodes = [], [leaves.where("nodes = 1")], leaves
    most = leaves.agg(F.max("nodes")).first()[0] or 1
    while most > 1:
        path = f"{folder}/level{len(levels)}"
        _with_siblings(nodes, fanout).write.parquet(path)
        levels.append(spark.read.parquet(path))
        nodes = levels[-1].where("slot = 0").select(
            "tree",
            F.expr(f"place div {fanout}").alias("place"),
            F.expr(f"(nodes + {fanout - 1}) div {fanout}").alias("nodes"),
            F.sha2(F.concat("digest", _hex(F.col("siblings"))), 256).alias("digest"),
        )
        roots.append(nodes.where("nodes = 1"))
        most = -(-most // fanout)
    tops = [r.select("tree", F.lit(h).alias("height"), "digest") for h, r in enumerate(roots)]
    reduce(DataFrame.union, tops).coalesce(1).write.parquet(f"{folder}/roots")
    return levels, spark.read.parquet(f"{folder}/roots")


def _descend(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Hand proofs down to the leaves: (tree, place, proof, subroot, root).

    ``tops`` holds what is known of each tree's root: tree, height, proof, subroot and root.
    """
    kept = ["proof", "subroot", "root"]

    def roots(height: int) -> DataFrame:
        return tops.where(F.col("height") == height).select("tree", F.lit(0).cast("bigint").alias("place"), *kept)

    known = roots(len(levels))
    for height in range(len(levels) - 1, -1, -1):
        step = F.array(F.struct("slot", "siblings"))
        parents = known.withColumnRenamed("place", "_parent")
        children = levels[height].select("tree", "place", "slot", "siblings", F.expr(f"place div {fanout}").alias("_parent"))
        known = (
            parents.join(children, ["tree", "_parent"])
            .select("tree", "place", F.concat(step, "proof").cast(_PROOF).alias("proof"), "subroot", "root")
            .union(roots(height))
        )
    return known


def merkle_manifest(
    rows: DataFrame, digest: Column, group: str, order: str, keep: dict[str, Column] | None = None, fanout: int = 2
) -> DataFrame:
    """Build the manifest of a table and give each row its proof.

    ``digest`` is a row's digest as hex text (see :func:`row_digest`). Rows with one
    value of ``group`` make a tree, in the order of column ``order`` (null
    first, ties by digest); every ``fanout`` consecutive nodes have one parent,
    whose digest is that of theirs joined, and the last run may have fewer.
    The trees' roots, ordered by group (null first), make the tree on top.
    Other columns are ignored, but for the expressions in ``keep``.

    Returns ``order``, the kept columns, leaf, subroot (the root of the group's
    tree), root, and proof: for each level from the leaf up, the node's slot in
    its run and the digests of the run's others. :func:`fold_proof` recomputes
    the root. Repeated rows are leaves of their own; an empty table has none.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    spark = rows.sparkSession
    folder = run_dir(spark, "manifest")
    kept = F.struct(F.col(order).alias("order"), *[c.alias(name) for name, c in (keep or {}).items()])
    rows.select(F.col(group).alias("group"), F.col(order).alias("order"), digest.alias("digest"), kept.alias("kept")).write.parquet(
        f"{folder}/leaves"
    )
    by_place = [F.col("group").asc_nulls_first(), F.col("order").asc_nulls_first(), F.col("digest").asc()]
    leaves = with_position(spark.read.parquet(f"{folder}/leaves"), by_place)
    groups = leaves.groupBy("group").agg(F.min("position").alias("first"), F.count("*").alias("nodes"))
    with_position(groups, [F.col("group").asc_nulls_first()], "tree").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups").withColumnRenamed("group", "_group")
    lookup_join(leaves, groups, F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", (F.col("position") - F.col("first")).alias("place"), "nodes", "digest", "kept"
    ).write.parquet(f"{folder}/placed")
    leaves = spark.read.parquet(f"{folder}/placed")

    levels, subroots = _climb(leaves.drop("kept"), fanout, f"{folder}/groups_trees")
    top_leaves = subroots.select(
        F.lit(0).cast("bigint").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(groups.count()).cast("bigint").alias("nodes"), "digest"
    )
    top_levels, top = _climb(top_leaves, fanout, f"{folder}/top_tree")
    top = top.select("tree", "height", F.array().cast(_PROOF).alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    proofs = _descend(top_levels, top, fanout).select((F.col("place") + 1).alias("tree"), "proof", "root")
    tops = subroots.withColumnRenamed("digest", "subroot").join(proofs, "tree")
    tops.write.parquet(f"{folder}/tops")
    proofs = _descend(levels, spark.read.parquet(f"{folder}/tops"), fanout)
    return leaves.join(proofs, ["tree", "place"]).select(
        F.col("kept.order").alias(order), *[F.col(f"kept.{name}").alias(name) for name in keep or {}],
        F.col("digest").alias("leaf"), "subroot", "root", "proof",
    )


def document_manifest(spark, data_dir: str) -> DataFrame:
    """Prove every document, after n_chars of about one in seven has been raised by one.

    The altered documents are those whose doc_id, as decimal text, has a CRC-32
    that 7 divides. Their proofs must fail, and all others hold.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")

    def digest(n_chars: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, digest(F.col("n_chars") + 1))
    found = merkle_manifest(docs, digest(F.col("n_chars")), "lang", "doc_id", {"altered": altered})
    folded = fold_proof(F.coalesce("altered", "leaf"), F.col("proof"))
    return found.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
