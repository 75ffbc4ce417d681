"""Connected components of a node–link graph, as iterated Spark joins and aggregates.

Nodes are linked when they share a link value (an email, a phone ...).  Each
node starts labelled with itself; every round each link takes the smallest
label among its nodes and each node the smallest label among its links, and
then the label of the node its label names (pointer jumping).  Labels only
shrink and always name a node of the same component; when no label changes
every node holds the smallest node of its component.  Pointer jumping makes
the number of rounds grow with the logarithm of the longest chain of links,
not with the chain or the data size.

Every round is a pair of partial aggregates and joins, so a link shared by a
third of all nodes is combined map-side rather than gathered in one task.
Each round's labels are checkpointed to the session's checkpoint folder,
which cuts the lineage and lets a lost executor be recovered from the last
round rather than from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def connected_components(
    nodes: DataFrame,
    links: DataFrame,
    node_col: str,
    link_col: str,
    label_col: str = "component",
) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has one row per node in ``node_col``; ``links`` has
    ``(node_col, link_col)`` pairs.  Nodes without links are their own
    component.  Returns ``(node_col, label_col)``.
    """
    checkpoint_root(nodes.sparkSession)
    edges = links.select(F.col(node_col).alias("node"), F.col(link_col).alias("link")).dropDuplicates()
    edges = edges.checkpoint(eager=True)
    labels = edges.select("node").distinct().withColumn("label", F.col("node")).checkpoint(eager=True)

    while True:
        link_min = (
            edges.join(labels, "node")
            .groupBy("link")
            .agg(F.min("label").alias("link_label"))
        )
        node_min = edges.join(link_min, "link").groupBy("node").agg(F.min("link_label").alias("cand"))
        spread = labels.join(node_min, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", F.coalesce("cand", "label")).alias("label")
        )
        # Pointer jumping: also take the label of the node named by the label,
        # which roughly doubles how far a label travels per round, so a chain
        # of L links needs about log2(L) rounds rather than L.
        hop = spread.select(F.col("node").alias("via"), F.col("label").alias("via_label"))
        updated = (
            spread.join(hop, spread["label"] == hop["via"], "left")
            .select(
                "node",
                F.least("label", F.coalesce("via_label", "label")).alias("label"),
                "old",
            )
            .withColumn("moved", F.col("label") < F.col("old"))
            .drop("old")
            .checkpoint(eager=True)
        )
        moved = updated.filter("moved").limit(1).count()
        labels = updated.drop("moved")
        if moved == 0:
            break

    return (
        nodes.select(F.col(node_col).alias("node"))
        .join(labels, "node", "left")
        .select(F.col("node").alias(node_col), F.coalesce("label", "node").alias(label_col))
    )
