"""Exact similarity join of sets: all pairs that share a large enough part of their members.

The similarity of two sets is the number of members they share over the number
they have together. Comparing all pairs is out of the question, and so is
joining sets on every shared member: one popular member would pair up all sets
that have it. Two facts keep the join small and exact:

* With members sorted from rarest to most common, similar sets share one of
  their first members, and the more members a set has, the more of its common
  ones never matter. The smaller set of a pair can leave out even more.
* Similar sets have similar sizes, and after their first shared member enough
  members must remain to reach the similarity.

The pairs that remain are counted exactly. A set is never held in one row, so a
set that holds a large share of all members is spread over tasks like any other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.operators.ordering import with_position
from linetally.operators.running import with_number
from linetally.session import materialize


def _ceil_share(size: Column, part: int, whole: int) -> Column:
    """``ceil(size * part / whole)``, exact for sizes up to 2 ** 50."""
    return F.ceil(size * part / whole)


def similar_sets(members: DataFrame, item: str, member: str, part: int = 1, whole: int = 2) -> DataFrame:
    """``(a, b, shared, together)`` for all pairs of items with ``shared / together >= part / whole``.

    ``members`` has one row per item and member; repeated rows change nothing, and
    rows with a null item or member are left out. ``a`` is the smaller item.
    """
    pairs = materialize(members.select(F.col(item).alias("item"), F.col(member).alias("member")).dropna().distinct())
    # A member's number is its place from rarest to most common, so numbers also sort members.
    popularity = pairs.groupBy("member").agg(F.count("*").alias("items"))
    numbered = with_position(popularity, ["items", "member"], pos="number").select("member", "number")
    sizes = pairs.groupBy("item").agg(F.count("*").alias("size"))
    placed = with_number(pairs.join(numbered, "member").select("item", "number"), ["item"], ["number"], name="place")
    sets = materialize(placed.join(sizes, "item"))

    as_smaller = F.col("size") - _ceil_share(F.col("size"), 2 * part, part + whole) + 1
    as_larger = F.col("size") - _ceil_share(F.col("size"), part, whole) + 1
    small = sets.where(F.col("place") <= as_smaller).select("number", *[F.col(c).alias(f"small_{c}") for c in ("item", "place", "size")])
    large = sets.where(F.col("place") <= as_larger).select("number", *[F.col(c).alias(f"large_{c}") for c in ("item", "place", "size")])
    in_order = F.struct("small_size", "small_item") < F.struct("large_size", "large_item")
    near_size = F.col("small_size") * whole >= F.col("large_size") * part
    most_shared = 1 + F.least(F.col("small_size") - F.col("small_place"), F.col("large_size") - F.col("large_place"))
    enough_left = most_shared * (part + whole) >= (F.col("small_size") + F.col("large_size")) * part
    candidates = small.join(large, "number").where(in_order & near_size & enough_left)
    candidates = candidates.select("small_item", "large_item", "small_size", "large_size").distinct()

    of_small = sets.select(F.col("item").alias("small_item"), "number")
    of_large = sets.select(F.col("item").alias("large_item"), "number")
    shared = candidates.join(of_small, "small_item").join(of_large, ["large_item", "number"])
    counted = shared.groupBy("small_item", "large_item", "small_size", "large_size").agg(F.count("*").alias("shared"))
    together = F.col("small_size") + F.col("large_size") - F.col("shared")
    return counted.where(F.col("shared") * whole >= together * part).select(
        F.least("small_item", "large_item").alias("a"), F.greatest("small_item", "large_item").alias("b"), "shared", together.alias("together")
    )
