"""Connected components over id graphs, as iterated DataFrame joins.

Each round rewires the edges twice. First every node hands its larger
neighbours to the least node it knows, then every node does the same with
its smaller neighbours and itself. Edges never multiply, long chains fold
up, and in the end each node has a single edge to the least node of its
component. Every step is checkpointed, so the lineage stays short and a
lost executor recomputes one step, not all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """The least ``dst`` of each ``src``.

    The extra repartition leaves the result without the join key's layout, so
    a join has to shuffle both sides and Spark can split the rows of a node
    with very many neighbours.
    """
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    return least.repartition(F.xxhash64("least", "src"))


def _rewired(src: Column, dst: Column) -> list[Column]:
    return [F.greatest(src, dst).alias("src"), F.least(src, dst).alias("dst")]


def linked_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge to another node with the least node of its component.

    ``edges`` has ``src`` and ``dst`` of one type; edges with a null end and
    from a node to itself are ignored. Returns ``id`` and ``component``.
    Needs ``spark.checkpoint.dir``.
    """
    src, dst = F.col("src"), F.col("dst")
    now = edges.filter(src != dst).select(*_rewired(src, dst)).distinct().checkpoint()
    fingerprint = [F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))]
    before, after = None, now.agg(*fingerprint).first()
    while before != after:
        both = now.unionByName(now.select(dst.alias("src"), src.alias("dst")))
        larger = both.filter(dst > src).join(_least_neighbour(both), "src")
        folded = larger.select(*_rewired(dst, F.least("src", "least"))).distinct().checkpoint()
        smaller = folded.join(_least_neighbour(folded), "src")
        moved = smaller.select(F.explode(F.array("src", "dst")).alias("src"), F.col("least").alias("dst"))
        now = moved.filter(src != dst).distinct().checkpoint()
        before, after = after, now.agg(*fingerprint).first()
    return now.select(src.alias("id"), dst.alias("component")).unionByName(
        now.select(dst.alias("id"), dst.alias("component")).distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the least node id of its component.

    ``nodes`` has one column ``id``; ``edges`` has ``src`` and ``dst``. String
    ids compare in binary order. Returns ``id`` and ``component``.
    """
    linked = linked_components(edges)
    labels = nodes.select("id").distinct().join(linked, "id", "left")
    return labels.select("id", F.coalesce("component", "id").alias("component"))


def component_sizes(labels: DataFrame, size_name: str) -> DataFrame:
    """Add the number of nodes in each component; the count is joined back, not windowed.

    Only the sizes are laid out anew, so that Spark can split the rows of the
    largest component in the join.
    """
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias(size_name))
    return labels.join(sizes.repartition(F.xxhash64("component", size_name)), "component")
