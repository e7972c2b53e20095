"""Connected components of a graph given as a DataFrame of links.

Each round every node points to its smallest neighbour, the pointers are
followed to their roots, and the links are redrawn between roots. At least half
of the linked nodes disappear in a round, so few rounds are needed, and what is
shuffled shrinks with them. Roots are the smallest nodes of what they stand for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _follow(parents: DataFrame) -> DataFrame:
    """Replace each ``parent`` by the root it leads to; pointers only go down.

    Every pass doubles the distance covered. Both sides of the join are stored
    tables, so adaptive execution can split a parent that very many nodes share.
    """
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("__above"))
        moved = parents.join(above, "parent", "left").select(
            "node",
            F.coalesce("__above", "parent").alias("parent"),
            (F.coalesce("__above", "parent") != F.col("parent")).alias("__moved"),
        )
        moved = moved.checkpoint()
        done = moved.filter("__moved").isEmpty()
        parents = moved.drop("__moved")
        if done:
            return parents


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node in ``links`` (``src``, ``dst``).

    ``label`` is the smallest node of the component. Direction, repeated links
    and links of a node to itself don't matter; links with a null end are left
    out. Needs a checkpoint folder.
    """

    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()

    known = ordered(links.dropna(subset=["src", "dst"])).checkpoint()
    labels = known.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    labels = labels.withColumn("label", F.col("node"))
    left = known.filter("src != dst")
    while not left.isEmpty():
        # A node's smallest neighbour is below it or the node is a root.
        smallest = left.select("src", "dst").union(left.select("dst", "src")).groupBy(F.col("src").alias("node"))
        parents = smallest.agg(F.min("dst").alias("parent")).select("node", F.least("node", "parent").alias("parent"))
        roots = _follow(parents.checkpoint())
        labels = (
            labels.join(roots.withColumnRenamed("node", "label"), "label", "left")
            .select("node", F.coalesce("parent", "label").alias("label"))
            .checkpoint()
        )
        for end in ("src", "dst"):
            left = left.join(roots.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("parent", end)
        left = ordered(left.filter("src != dst")).checkpoint()
    return labels
