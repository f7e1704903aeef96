"""Recommendations from random walks between items and their members.

A walk starts at a member, goes to one of its items, on to another member of that
item, and ends at one of that member's items. Items where a member's walks end
often are liked by those who share its taste. Counting all ways instead would pair
up all items of each member and all members of each item, which grows with the
square of a popular one.

Where a walk goes from its first item does not depend on who started it. So each item
draws its onward ways once, as many as one member can need, and its members walk along
them: a member of one item takes all of them, a member of several items takes a share
of each item's. What is drawn and joined grows with the items, and what is sent to
a member is one short list for each of its items.

Members are numbered by their items, so that an onward way is a join on a member and a
number drawn for it. Draws are made by hashing, so a repeated run, or a task that runs
again, takes the same walks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.operators.running import with_number
from linetally.session import materialize

WALKS = 100


def _onward_ways(memberships: DataFrame, walks: int) -> DataFrame:
    """``(item, way, end)``: up to ``walks`` numbered ways from each item over one of its members to another item.

    They lead over as many different members as there are, each about equally often. Ways
    back to the same item are left out, as all who start there have it already.
    """
    audience = Window.partitionBy("item")
    place = F.row_number().over(audience.orderBy(F.xxhash64("item", "member"), "member"))
    drawn = memberships.select("item", "member", "items", place.alias("place")).where(F.col("place") <= walks)
    ways = drawn.withColumn("members", F.count("*").over(audience)).select("item", "member", "items", F.explode(F.sequence("place", F.lit(walks), F.col("members").cast("int"))).alias("way"))
    number = F.pmod(F.xxhash64("item", "member", "way"), F.col("items")) + 1
    ends = memberships.select("member", "number", F.col("item").alias("end"))
    return ways.select("item", "member", "way", number.alias("number")).join(ends, ["member", "number"]).where(F.col("end") != F.col("item")).select("item", "way", "end")


def recommend_by_walks(members: DataFrame, item: str, member: str, n: int = 10, walks: int = WALKS) -> DataFrame:
    """``(<member>, rank, <item>, visits)``: for each member up to ``n`` items that it does not have yet.

    ``members`` has one row per item and member; repeated rows change nothing, and
    rows with a null item or member are left out. ``visits`` counts the member's walks
    that ended at the item; most visited items come first, ties by item. A member
    takes ``walks`` walks, rounded up to equally many from each of its items. It gets
    no row if none of its walks ends at an item that is new to it.
    """
    pairs = members.select(F.col(item).alias("item"), F.col(member).alias("member")).dropna().distinct()
    numbered = with_number(pairs, ["member"], ["item"])
    memberships = numbered.join(numbered.groupBy("member").agg(F.max("number").alias("items")), "member")
    # Saved, so that the join below can split the members of a popular item over several tasks.
    ways = materialize(_onward_ways(memberships, walks).groupBy("item").agg(F.collect_list(F.struct("way", "end")).alias("ways")))

    first, each = F.pmod(F.xxhash64("member", "item"), F.lit(walks)), F.ceil(F.lit(walks) / F.col("items"))
    taken = F.filter("ways", lambda way: F.pmod(way["way"] + first, F.lit(walks)) < each)
    ends = F.coalesce(F.transform(taken, lambda way: way["end"]), F.array())
    # The member's own item leads each list, so known items are told apart without another join.
    lists = memberships.join(ways, "item", "left").select("member", F.array_prepend(ends, F.col("item")).alias("ends")).repartition("member")
    visited = lists.select("member", F.posexplode("ends").alias("place", "item")).groupBy("member", "item").agg(F.min("place").alias("place"), F.count("*").alias("visits"))
    order = Window.partitionBy("member").orderBy(F.desc("visits"), "item")
    ranked = visited.where(F.col("place") > 0).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select(F.col("member").alias(member), "rank", F.col("item").alias(item), "visits")
