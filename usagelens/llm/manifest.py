"""Merkle manifest of a dataset: a digest for each row, each group of rows and the whole table.

Every row is a leaf.  The leaves of a group, in order of their ids, are hashed in pairs, level by
level (a node without a partner is hashed alone), until one digest is left, the group's subroot; the
subroots are hashed in the same way into the root.  A row's proof is the siblings on its way up:
whoever holds the row, its proof and the root can tell whether the row has changed.

The rows are sorted and numbered with Spark, so that no task ever holds a whole group:

1. Superblocks of ``2 ** LEVELS`` neighbouring nodes are each reduced to one node.  Those nodes
   are reduced in the same way, until every group, and then the table, has one.
2. From the top down, the nodes of each superblock are cogrouped with the outer nodes that lie
   above it.  The group finishes its part of the tree, joins the proofs and folds every claimed
   digest with its proof.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from usagelens.session import checkpoint_root

#: Levels of the tree that one superblock spans.
LEVELS = 12


def row_digest(values: Iterable[Column | str]) -> Column:
    """SHA-256 of a row: ``-`` for a null, else the byte count, ``:`` and the value as text."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def fold(leaf: str, proof: str) -> str:
    """The root that a leaf and its proof lead to.

    For each level a proof holds ``-`` (no sibling), or ``L`` or ``R`` and the left or right sibling.
    """
    node, at = leaf, 0
    while at < len(proof):
        side, sibling = proof[at], proof[at + 1 : at + 65]
        if side == "-":
            node, at = digest(node), at + 1
        else:
            node, at = digest(sibling, node) if side == "L" else digest(node, sibling), at + 65
    return node


def _levels(nodes: list[str], n: int, levels: int) -> Iterable[list[str]]:
    """The nodes of a superblock at each level below its top, in a group of ``n`` nodes; the top comes last."""
    for _ in range(levels):
        if n == 1:
            break
        yield nodes
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        n = (n + 1) // 2
    yield nodes


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's place ``pos`` in its ``tree``, and the tree's number of nodes ``n``.

    A checkpoint keeps the sorted partitions; a node's place follows from the counts of the
    partitions before its own.
    """
    places = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("row", 33).alias("part")
    counts = places.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("size"))
    whole = Window.partitionBy("tree")
    before = F.sum("size").over(whole.orderBy("part")) - F.col("size")
    counts = counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("size").over(whole).alias("n"))
    return places.withColumn("part", part).join(counts, ["tree", "part"]).withColumn("pos", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _reduced(nodes: DataFrame, levels: int) -> DataFrame:
    """One node for each superblock."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        *_, (node,) = _levels(block["node"].tolist(), int(block["n"].iloc[0]), levels)
        return block.head(1).assign(pos=block["block"], node=node)[["tree", "pos", "node"]]

    tops = _in_blocks(nodes.select("tree", "pos", "n", "node"), levels).applyInPandas(top, "tree string, pos long, node string")
    return tops.withColumn("n", F.count("*").over(Window.partitionBy("tree"))).checkpoint()


def _in_blocks(nodes: DataFrame, levels: int) -> GroupedData:
    return nodes.withColumn("block", F.shiftright("pos", levels)).groupBy("tree", "block")


def _proven(nodes: DataFrame, outer: DataFrame, levels: int) -> DataFrame:
    """The nodes with their subroot, root and proof; those with a ``claim`` also get the root that it folds to."""

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        *below, _ = _levels(block["node"].tolist(), int(block["n"].iloc[0]), levels)
        above = above.iloc[0]
        proofs = [above["proof"]]
        for level in reversed(below):
            steps = ("L" + level[i - 1] if i % 2 else "R" + level[i + 1] if i + 1 < len(level) else "-" for i in range(len(level)))
            proofs = [step + proofs[i // 2] for i, step in enumerate(steps)]
        block = block.assign(subroot=above["subroot"], root=above["root"], proof=proofs)
        if "claim" in block:
            block["folded_root"] = [fold(claim, proof) for claim, proof in zip(block["claim"], proofs)]
        return block[names]

    names = ["tree", "pos", "subroot", "root", "proof"]
    if "claim" in nodes.columns:
        names = ["id", "node", *names[2:], "folded_root"]
    above = outer.select("tree", F.col("pos").alias("block"), "subroot", "root", "proof").groupBy("tree", "block")
    return _in_blocks(nodes, levels).cogroup(above).applyInPandas(finish, ", ".join(f"{c} {'long' if c == 'pos' else 'string'}" for c in names))


def _outer(nodes: DataFrame, levels: int, groups: bool = True) -> DataFrame:
    """For each node its ``subroot``, the ``root`` and the ``proof`` that leads there.

    With ``groups``, every tree is a group of rows, and what is left of them forms the last tree.
    """
    if not nodes.where("n > 1").isEmpty():
        return _proven(nodes, _outer(_reduced(nodes, levels), levels, groups), levels)
    if not groups:
        return nodes.select("tree", "pos", F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"), F.lit("").alias("proof"))
    last = _numbered(nodes.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), ["name"]).checkpoint()
    subroots = last.select(F.col("name").alias("tree"), "pos", F.col("node").alias("subroot"))
    above = _outer(last.drop("name"), levels, groups=False).select("pos", "root", "proof")
    return subroots.join(above, "pos").select("tree", F.lit(0).cast("long").alias("pos"), "subroot", "root", "proof")


def manifest(rows: DataFrame, values: list[str], id_col: str = "doc_id", group_col: str = "lang", claimed: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """The digests and the proof of every row, checked against the root.

    A row's ``leaf`` is the digest of its ``values``.  ``claimed`` is the digest that a copy of the row
    is said to have (see :func:`row_digest`), by default its own.  Returns the id, ``leaf``,
    ``subroot``, ``root``, ``proof`` (see :func:`fold`), ``folded_root`` (where the claimed digest and
    the proof lead) and ``verified``, whether that is the root.

    Groups follow each other in the order of their UTF-8 bytes, with the null group first; so do
    null ids within a group.  Rows with equal ids stand in the order of their leaves, and a repeated row has a
    leaf for each time.  An empty table gives no rows.
    """
    checkpoint_root(rows.sparkSession)
    leaf = row_digest(values)
    leaves = rows.select(
        F.col(id_col).alias("id"),
        # nulls get a text of their own, before all others
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        leaf.alias("node"),
        (leaf if claimed is None else claimed).alias("claim"),
    ).checkpoint()
    nodes = _numbered(leaves, ["id", "node"]).withColumn("id", F.col("id").cast("string"))
    return _proven(nodes, _outer(_reduced(nodes, levels), levels), levels).select(
        F.col("id").cast(rows.schema[id_col].dataType).alias(id_col),
        F.col("node").alias("leaf"), "subroot", "root", "proof", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
