"""Greedy set cover: the few sets that together reach the most members.

Each step takes the set with the most members that no earlier step reached.
Counting all sets anew after every step would read the table once a step. Here
one reading settles several steps: the sets with the highest counts are looked
at together, and members are counted by which of these sets they belong to.
These counts, at most ``2 ** AHEAD`` of them, say what each set still adds after
every choice. Counts only ever fall, so a choice is final as long as it beats the
best count outside the sets looked at. Then the members reached are taken out of
the table, and the next reading starts on what is left.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.session import materialize

# Sets looked at in one reading of the table.
AHEAD = 16


def greedy_cover(members: DataFrame, item: str, member: str, n: int) -> DataFrame:
    """``(step, <item>, added, reached)``: up to ``n`` items, each adding the most members not reached before.

    ``members`` has one row per item and member; repeated rows change nothing, and
    rows with a null item or member are left out. Among items that add equally
    many, the smallest is taken. Fewer rows come back when no item adds a member.
    """
    left = materialize(members.select(F.col(item).alias("item"), F.col(member).alias("member")).dropna().distinct())
    steps: list[tuple[Any, int]] = []
    while len(steps) < n:
        counts = left.groupBy("item").agg(F.count("*").alias("size"))
        best = [(-r.size, r.item) for r in counts.orderBy(F.desc("size"), "item").limit(AHEAD + 1).collect()]
        if not best:
            break
        ahead, beyond = [name for _, name in best[:AHEAD]], best[AHEAD:]
        bit = F.call_function("shiftleft", F.lit(1), (F.array_position(F.array(*map(F.lit, ahead)), F.col("item")) - 1).cast("int"))
        belonging = left.where(F.col("item").isin(ahead)).groupBy("member").agg(F.bit_or(bit).alias("belongs"))
        groups = {r.belongs: r.members for r in belonging.groupBy("belongs").agg(F.count("*").alias("members")).collect()}
        chosen = _choose(ahead, groups, beyond, n - len(steps))
        steps += chosen
        if len(steps) < n:
            reached = left.where(F.col("item").isin([name for name, _ in chosen])).select("member").distinct()
            left = materialize(left.join(reached, "member", "left_anti"))

    rows, total = [], 0
    for step, (name, added) in enumerate(steps, 1):
        total += added
        rows.append((step, name, added, total))
    schema = f"step bigint, item {members.schema[item].dataType.simpleString()}, added bigint, reached bigint"
    return members.sparkSession.createDataFrame(rows, schema).withColumnRenamed("item", item)


def _choose(ahead: list, groups: dict[int, int], beyond: list[tuple[int, Any]], room: int) -> list[tuple[Any, int]]:
    """The next choices that are certain, with what each adds.

    ``groups`` counts members by the items of ``ahead`` they belong to, one bit each;
    ``beyond`` holds the best item outside ``ahead``, if any, as ``(-size, item)``.
    """
    chosen: list[tuple[Any, int]] = []
    while groups and len(chosen) < room:
        adds = [sum(members for belongs, members in groups.items() if belongs >> i & 1) for i in range(len(ahead))]
        place = min(range(len(ahead)), key=lambda i: (-adds[i], ahead[i]))
        if beyond and (-adds[place], ahead[place]) > beyond[0]:
            break
        chosen.append((ahead[place], adds[place]))
        groups = {belongs: members for belongs, members in groups.items() if not belongs >> place & 1}
    return chosen
