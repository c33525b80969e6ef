"""A Merkle tree over a table: one digest for all rows, and a proof for each.

The rows of each source are the leaves of a tree in which every run of three
nodes is hashed into one; the roots of the sources, in order, are the leaves of
the last tree. A row is proved with the digests that stand beside its path, so
whoever has the root can check a single row without the others.

Trees are cut into superblocks of 3**HEIGHT neighbouring nodes, which reduce on
their own, level by level, until every tree has one node. On the way back,
the nodes of each superblock are cogrouped with the path that leads on from
its root. That finishes the reduction inside, joins both parts of the
proofs and folds them. No task holds more than a few superblocks, however large a
source is; small trees that follow each other share one task call.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from rigwatch.operators.sequencing import sequence
from rigwatch.session import materialize

#: Nodes that are hashed into one, and levels that a superblock reduces at once.
WIDTH = 3
HEIGHT = 8
SPAN = WIDTH**HEIGHT

_SUPERBLOCK = "of_region long, of_block long, tree long, place long, size long, digest string"


def record_digest(*columns: Column) -> Column:
    """SHA-256 of values: '-' for a null, else the number of UTF-8 bytes, ':' and the value as text."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def fold(digest: str, proof: str) -> str:
    """The root that a digest and a proof lead to."""
    for step in proof.split():
        digest = sha256(digest.join(step.split(".")).encode()).hexdigest()
    return digest


def _levels(digests: list[str], whole: bool) -> list[list[str]]:
    """The levels of a superblock, from its nodes to its root; a tree that fits one ends as soon as one node is left."""
    levels = [digests]
    while len(levels[-1]) > 1 or not whole and len(levels) <= HEIGHT:
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + WIDTH]).encode()).hexdigest() for i in range(0, len(below), WIDTH)])
    return levels


def _reduce(nodes: pd.DataFrame) -> pd.DataFrame:
    """The root of each tree's part of a superblock call: a node of the next level."""
    roots = []
    for (tree, size), part in nodes.sort_values(["tree", "place"]).groupby(["tree", "size"], sort=False):
        root = _levels(part["digest"].tolist(), size <= SPAN)[-1][0]
        roots.append((part["region"].iat[0], part["block"].iat[0], tree, part["place"].iat[0] // SPAN, -(-size // SPAN), root))
    return pd.DataFrame(roots, columns=["of_region", "of_block", "tree", "place", "size", "digest"])


def _prove(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """The proof of each node: its path inside the superblock, then the path that leads on from there."""
    beyond = dict(zip(outer["tree"], outer["proof"]))
    nodes = nodes.sort_values(["tree", "place"])
    proofs: list[str] = []
    for (tree, size), part in nodes.groupby(["tree", "size"], sort=False):
        paths = [beyond[tree]]
        for level in reversed(_levels(part["digest"].tolist(), size <= SPAN)[:-1]):
            starts = [i - i % WIDTH for i in range(len(level))]
            paths = [f"{''.join(level[a:i])}.{''.join(level[i + 1 : a + WIDTH])} {paths[i // WIDTH]}" for i, a in enumerate(starts)]
        proofs += paths
    nodes = nodes.assign(proof=proofs, top=nodes["tree"].map(dict(zip(outer["tree"], outer["top"]))))
    if "received" in nodes:
        nodes["folded_root"] = [fold(r, p) for r, p in zip(nodes["received"], proofs)]
    return nodes.drop(columns=["region", "block", "size", "digest", "place"])


def _placed(nodes: DataFrame, stretch: int) -> DataFrame:
    """Name the superblock of each node: a part of a large tree, or all small trees that begin in one stretch of leaves."""
    large = F.col("size") > SPAN
    region = F.when(large, F.col("tree")).otherwise(F.floor(F.col("tree") / stretch))
    return nodes.withColumns({"region": region, "block": F.when(large, F.floor(F.col("place") / SPAN)).otherwise(F.lit(-1))})


def _climb(leaves: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """The nodes of each level of superblocks, and the roots of the trees that end there.

    Leaves have a ``tree`` (the number of its first leaf in all trees), their
    ``place`` in it, its ``size`` and a ``digest``.
    """
    levels, stretch = [], SPAN
    nodes = _placed(leaves, stretch)
    while True:
        columns = ["region", "block", "tree", "place", "size", "digest"]
        above = materialize(nodes.select(*columns).groupBy("region", "block").applyInPandas(_reduce, _SUPERBLOCK))
        levels.append((nodes, above.where("size = 1")))
        if above.where("size > 1").isEmpty():
            return levels
        stretch *= SPAN
        nodes = _placed(above.where("size > 1"), stretch)


def _descend(levels: list[tuple[DataFrame, DataFrame]], beyond: DataFrame) -> DataFrame:
    """The leaves with their ``proof`` and the root of their tree as ``top``.

    ``beyond`` has the path that leads on from the root of each ``tree``.
    """
    wanted = [F.col("of_region").alias("region"), F.col("of_block").alias("block"), "tree", "proof", "top"]
    proved = None
    for nodes, ended in reversed(levels):
        outer = ended.withColumn("top", F.col("digest")).join(beyond, "tree").select(*wanted)
        if proved is not None:
            outer = outer.unionByName(materialize(proved.select(*wanted)))
        kept = [f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema if f.name not in ("region", "block", "size", "digest", "place")]
        kept += ["proof string", "top string"] + ["folded_root string"] * ("received" in nodes.columns)
        proved = nodes.groupBy("region", "block").cogroup(outer.groupBy("region", "block")).applyInPandas(_prove, ", ".join(kept))
    return proved


def prove_rows(docs: DataFrame, columns: list[str], received: dict[str, str] | None = None, id: str = "doc_id", group: str = "source") -> DataFrame:
    """Enter every row in a Merkle tree and check what was received against it.

    A row's ``leaf`` is the :func:`record_digest` of ``columns``. The leaves of
    each ``group`` ascend by ``id`` (then by leaf) and lead to its ``subroot``; the
    subroots, in order of the groups' bytes and null first, lead to the ``root``.
    ``received`` names, for some of the columns, other columns with the values that
    arrived. Returns ``id``, ``leaf``, ``subroot``, ``root``, ``proof`` (a step for
    each level: the digests before the row's own node, a dot, and those after it),
    ``folded_root`` (where the received values lead) and ``verified``. Null ids and
    groups are values like others, equal rows are separate leaves, and a table
    without rows gives none.
    """
    arrived = [(received or {}).get(c, c) for c in columns]
    leaves = materialize(
        docs.select(
            F.col(id).alias("id"), F.col(group).alias("group"), record_digest(*map(F.col, columns)).alias("digest"), record_digest(*map(F.col, arrived)).alias("received")
        )
    )
    leaves = materialize(sequence(leaves, ["group", "id", "digest"], "number"))
    groups = leaves.groupBy("group").agg(F.min("number").alias("tree"), F.count("*").alias("size"))
    leaves = leaves.withColumnRenamed("group", "of").join(groups, F.col("of").eqNullSafe(F.col("group")))
    place = (F.col("number") - F.col("tree")).alias("place")
    trees = _climb(leaves.select("id", F.col("digest").alias("leaf"), "received", "tree", place, "size", "digest"))

    subroots = materialize(reduce(DataFrame.unionByName, [ended.select("tree", "digest") for _, ended in trees]))
    size = F.lit(subroots.count())
    numbered = sequence(subroots, ["tree"], "number").select(F.col("tree").alias("source_tree"), F.lit(0).cast("long").alias("tree"), (F.col("number") - 1).alias("place"), size.cast("long").alias("size"), "digest")
    last = _climb(numbered)
    start = docs.sparkSession.createDataFrame([(0, "")], "tree long, proof string")
    paths = materialize(_descend(last, start)).select(F.col("source_tree").alias("tree"), "proof", F.col("top").alias("root"))
    root = paths.select("root").first()  # one value for all

    proved = _descend(trees, paths.drop("root")).withColumn("root", F.lit(root and root[0]).cast("string"))
    return proved.select(F.col("id").alias(id), "leaf", F.col("top").alias("subroot"), "root", F.trim("proof").alias("proof"), "folded_root", F.col("folded_root").eqNullSafe(F.col("root")).alias("verified"))
