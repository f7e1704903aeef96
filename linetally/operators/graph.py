"""Connected components over links between nodes, or between items that share members.

Links are kept as ``(node, low)`` rows with ``low < node``. Every round does two
steps that keep nodes connected and only ever lower ``low``:

1. each link is moved from ``low`` to the smallest neighbour of ``low``;
2. the smallest neighbour of each node takes over the node's other neighbours.

Both halve long chains whatever the order of the ids along them, so the number
of rounds grows with the logarithm of the longest chain. Rounds go on until the
links no longer change: then every node points straight at the smallest node of
its component. A node with very many links is aggregated before the shuffle and
joined on its id, where adaptive execution splits it; no node's links are ever
gathered in one row. Each round is saved with a checkpoint, which cuts the
lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.session import materialize


def components_of_links(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` of every linked node: the smallest node it can reach.

    Links with a null end or from a node to itself are ignored; a node that has
    no other link is not in the result.
    """
    ends = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("low"))
    complete = links[left].isNotNull() & links[right].isNotNull() & (links[left] != links[right])
    edges = materialize(ends.where(complete).distinct())
    state = _state(edges)
    while True:
        edges = materialize(_one_round(edges))
        previous, state = state, _state(edges)
        if state == previous:
            break
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select("node", F.col("low").alias("component")).unionByName(roots)


def _one_round(edges: DataFrame) -> DataFrame:
    moved = (
        edges.join(_lowest(edges).withColumnRenamed("node", "low"), "low", "left")
        .select("node", F.coalesce("lowest", "low").alias("low"))
        .distinct()
    )
    taken = moved.join(_lowest(moved), "node")
    ends = F.explode(F.array("node", "low")).alias("node")
    return taken.select(ends, F.col("lowest").alias("low")).where(F.col("node") != F.col("low")).distinct()


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("low").alias("lowest"))


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of the set of links, equal for two rounds only if nothing changed."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low")), F.bit_xor(F.xxhash64("low", "node"))).first())


def connected_components(edges: DataFrame, item: str, member: str, items: DataFrame | None = None) -> DataFrame:
    """``(item, component)``: the smallest item id among the items that chains of shared members connect.

    ``edges`` holds (item, member) pairs; ``items`` optionally adds items that
    have no edges, which become their own component. A member links each of its
    items to its smallest one, never all pairs of them.
    """
    pairs = edges.select(item, member).where(F.col(item).isNotNull() & F.col(member).isNotNull()).distinct()
    smallest = pairs.groupBy(member).agg(F.min(item).alias("_smallest"))
    found = components_of_links(pairs.join(smallest, member), item, "_smallest").withColumnRenamed("node", item)
    all_items = pairs.select(item) if items is None else items.select(item).where(F.col(item).isNotNull()).unionByName(pairs.select(item))
    return all_items.distinct().join(found, item, "left").select(item, F.coalesce("component", item).alias("component"))
