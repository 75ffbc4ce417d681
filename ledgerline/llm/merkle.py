"""A Merkle manifest of a dataset: one digest for all rows, and for every row a witness that it belongs.

The rows of each group, in the order of their ids, are the leaves of a tree in
which up to 16 neighbours make a parent; the roots of the groups are in turn
the leaves of the last tree.  A witness holds the siblings on the way from a
row to the root, so anybody who has the root can check one row by itself.

Leaves are appended one after another.  Each gets a partial witness with the
siblings that already stand in its open subtree, and every sibling completed
later is added to the witnesses before it.  Spark deals out aligned blocks of
256 leaves; the blocks' roots are appended to the next level in the same way
until every tree has a single one, so no group has to fit one task.

Rows without a group form a group of their own, before all others.  Of rows
with one id, or without any, the smaller digest comes first.  An empty table
has an empty manifest.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage
from ledgerline.operators import with_position

ARITY, BLOCK_LEVELS = 16, 2
BLOCK = ARITY**BLOCK_LEVELS
#: Stands in a witness where the digest on the way to the root belongs.
OWN = "*"


class OpenTree:
    """A tree of ``height`` levels that grows leaf by leaf and keeps its leaves' witnesses up to date."""

    def __init__(self, height: int):
        self.runs: list[list[tuple[str, list[str], list]]] = [[] for _ in range(height)]
        self.root = ""

    def append(self, digest: str, witnesses: list[list[list[str]]], level: int = 0) -> None:
        """Add a completed subtree, given by its digest and the witnesses of its leaves."""
        if level == len(self.runs):
            self.root = digest
            return
        run = self.runs[level]
        for _, siblings, _ in run:
            siblings.append(digest)
        siblings = [earlier for earlier, _, _ in run] + [OWN]
        for witness in witnesses:
            witness.append(siblings)
        run.append((digest, siblings, witnesses))
        if len(run) == ARITY:
            self.complete(level)

    def complete(self, level: int) -> None:
        """Turn the open run of a level, if any, into its parent."""
        run, self.runs[level] = self.runs[level], []
        if run:
            parent = sha256("".join(digest for digest, _, _ in run).encode()).hexdigest()
            self.append(parent, [witness for _, _, below in run for witness in below], level + 1)

    def finish(self) -> None:
        """Complete what is still open, from the leaves up."""
        for level in range(len(self.runs)):
            self.complete(level)


def levels(size: int) -> int:
    """Levels between ``size`` leaves and their root."""
    height = 0
    while ARITY**height < size:
        height += 1
    return height


def _grow_block(nodes: pa.Table) -> pa.Table:
    """Append the nodes of one block; add their witnesses and the block's root."""
    nodes = nodes.sort_by("place")
    tree = OpenTree(min(BLOCK_LEVELS, levels(nodes["size"][0].as_py())))
    witnesses: list[list[list[str]]] = [[] for _ in range(len(nodes))]
    for digest, witness in zip(nodes["digest"].to_pylist(), witnesses, strict=True):
        tree.append(digest, [witness])
    tree.finish()
    texts = [["".join(siblings) for siblings in witness] for witness in witnesses]
    nodes = nodes.append_column("witness", pa.array(texts, pa.list_(pa.string())))
    return nodes.append_column("top", pa.array([tree.root] * len(nodes)))


def _witnessed(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Witnesses of ``(tree, place, size, digest, ...)``; ``above`` gives those of the trees' own roots."""
    blocks = nodes.withColumn("block", F.expr(f"place div {BLOCK}"))
    schema = blocks.limit(0).withColumns({"witness": F.lit(None).cast("array<string>"), "top": F.lit("")}).schema
    grown = stage(blocks.groupBy("tree", "block").applyInArrow(_grow_block, schema), "merkle-blocks")
    tops = grown.filter(F.col("place") % BLOCK == 0).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest")
    )
    done = grown.filter(F.col("size") > BLOCK).isEmpty()
    upper = (above(tops) if done else _witnessed(tops, above).drop("digest")).withColumnsRenamed({"place": "block", "witness": "upper"})
    return (
        grown.drop("size", "top").join(upper, ["tree", "block"]).withColumn("witness", F.concat("witness", "upper")).drop("block", "upper")
    )


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Number the nodes of each ``tree`` from 0 and count them."""
    numbered = with_position(nodes, [F.col("tree"), *map(F.col, order)], "place")
    trees = numbered.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    # A row per stretch of positions, so that the join does not bring a large tree together.
    stretches = trees.withColumn("stretch", F.expr(f"explode(sequence(first div {BLOCK}, (first + size - 1) div {BLOCK}))"))
    stretched = numbered.withColumn("stretch", F.expr(f"place div {BLOCK}"))
    return stretched.join(stretches, ["tree", "stretch"]).withColumn("place", F.col("place") - F.col("first")).drop("first", "stretch")


def _roots_witnessed(roots: DataFrame) -> DataFrame:
    """Witnesses of the trees' roots in the last tree, which has no name."""
    leaves = roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    end = lambda top: top.select("tree", "place", F.array().cast("array<string>").alias("witness"), F.col("digest").alias("root"))
    return _witnessed(_placed(leaves, "name"), end).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "witness", "root", F.col("digest").alias("subroot")
    )


def manifest(rows: DataFrame, group_col: str = "source", id_col: str = "doc_id", leaf_col: str = "leaf") -> DataFrame:
    """``(row, subroot, root, witness)`` per row; ``row`` holds the row's own columns, ``leaf_col`` its digest."""
    group = F.col(group_col).cast("string")
    leaves = rows.select(
        F.when(group.isNull(), "").otherwise(F.concat(F.lit("="), group)).alias("tree"),
        F.col(id_col).alias("id"),
        F.col(leaf_col).alias("digest"),
        F.struct("*").alias("row"),
    )
    placed = _placed(stage(leaves, "merkle-leaves"), "id", "digest").drop("id")
    return _witnessed(placed, _roots_witnessed).select("row", "subroot", "root", "witness")


def row_digest(*columns: Column) -> Column:
    """SHA-256 over all given columns; lengths keep neighbouring values apart, and NULL differs from every text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def root_from(leaf: Column, witness: Column) -> Column:
    """The root that a leaf's digest leads to; any other leaf than the witness's own leads elsewhere."""
    return F.aggregate(witness, leaf, lambda digest, siblings: F.sha2(F.replace(siblings, F.lit(OWN), digest), 256))


def siblings_digest(witness: Column) -> Column:
    """SHA-256 over all siblings in a witness."""
    return F.sha2(F.replace(F.array_join(witness, ""), F.lit(OWN), F.lit("")), 256)


def check_copies(docs: DataFrame, received_col: str = "received_text") -> DataFrame:
    """Build the manifest of ``docs`` and check a received copy of each text against it.

    Returns per document its digests, the root that the received text leads to,
    and whether that is the manifest's root.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf, received = row_digest(*fields, F.col("text")), row_digest(*fields, F.col(received_col))
    same = F.col("text").eqNullSafe(F.col(received_col))
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(~same, received).alias("received"))
    found = manifest(leaves).select(
        "row.doc_id",
        "row.leaf",
        "subroot",
        "root",
        siblings_digest(F.col("witness")).alias("proof_sha256"),
        root_from(F.coalesce("row.received", "row.leaf"), F.col("witness")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
