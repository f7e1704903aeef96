"""Sorting, positions and top-N with ties.

Two building blocks keep every plan here free of single-task steps over the
whole input:

``with_position``
    Gives each row its 1-based position in a total order without a global
    ``row_number()`` window (which would pull every row into one task). The
    rows are range-partitioned and sorted by ``orderBy`` (with a hash of
    the row's own id as last key, so a long run of equal keys is split over several partitions);
    each task tags its rows with the partition id and a per-partition row
    index, and the tagged rows are checkpointed once; the row counts per partition (one small row
    per partition) are turned into starting offsets and broadcast back.
    Positions are exact and the output keeps the sorted partitioning, so
    writing it produces globally ordered part files.

``top_n_with_ties``
    Keeps the rows whose rank -- 1 plus the number of rows strictly ahead in
    the same group -- is at most ``n``, so a tie at the cut-off is kept whole.
    Without groups, rows are first counted per distinct value (combined
    map-side, so a huge tie is one row), the ``n`` best distinct values are
    taken with a per-partition top-``n`` (``TakeOrderedAndProject``), ranked,
    and joined back to the rows as a broadcast table of at most ``n`` rows;
    no task ever sorts the rows themselves. With groups, the same is done per
    group: rows are counted per (group, value), a ``row_number()`` filter lets
    Spark trim every map partition to the ``n`` best values of each group
    before the shuffle (``WindowGroupLimit``), and the ranks are joined back
    on (group, value), so neither a group holding a third of all rows nor a
    huge tie at the cut-off ever lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.columns import ColumnOrName, as_column
from linetally.session import checkpoint_root


def _orderings(order: Sequence[ColumnOrName]) -> list[Column]:
    return [as_column(o) for o in order]


def sort_by_metric_desc(df: DataFrame, metric: str, *tiebreak: ColumnOrName) -> DataFrame:
    """Rows ordered by ``metric`` largest first, then by the tie-break columns ascending."""
    return df.orderBy(F.col(metric).desc(), *_orderings(tiebreak))


def spread_ties(order: Sequence[ColumnOrName], tie: Sequence[str] = ()) -> list[Column]:
    """The orderings followed by a hash of the ``tie`` columns, which tell equal rows apart.

    A long run of equal keys (one hot key with one repeated value) is then split
    over many tasks, and a row keeps its place when a task is retried.
    """
    return [*_orderings(order), *([F.xxhash64(*tie).asc()] if tie else [])]


def with_position(df: DataFrame, order: Sequence[ColumnOrName], pos: str = "pos", tie: Sequence[str] = ()) -> DataFrame:
    """``df`` in the given total order with a 1-based ``pos`` column.

    Rows equal in every ordering column take their positions in any order;
    list every output column in ``order`` when positions must be reproducible.
    ``tie`` names columns that tell such rows apart; they only split long runs of
    equal rows over tasks and are dropped.
    """
    columns = [c for c in df.columns if c not in tie]
    return number_sorted(df.orderBy(*spread_ties(order, tie)).select(*columns), pos)


def number_sorted(ordered: DataFrame, pos: str = "pos") -> DataFrame:
    """``ordered`` with the 1-based place of each row in the order it has now.

    The sorted, tagged rows are saved once with a reliable ``checkpoint`` in the
    session's checkpoint folder, and both the per-partition counts and the
    positioned rows read that one copy. (Two separate evaluations of the sort
    could sample different range boundaries and disagree on partition sizes.)
    """
    checkpoint_root(ordered.sparkSession)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    # One row per shuffle partition: bounded by the partition count, safe to broadcast.
    located = tagged.join(F.broadcast(starts), "_part")
    first_row = F.shiftleft(F.col("_part").cast("long"), 33)
    return located.select(*ordered.columns, (F.col("_start") + F.col("_row") - first_row + F.lit(1)).alias(pos))


def _metric_order(metric: str, descending: bool) -> Column:
    return F.col(metric).desc() if descending else F.col(metric).asc()


def top_n_with_ties(
    df: DataFrame,
    metric: str,
    n: int,
    by: Sequence[str] = (),
    descending: bool = True,
    rank_col: str = "rank",
    weight: str | None = None,
) -> DataFrame:
    """Rows whose rank within their ``by`` group is at most ``n``, with a ``rank`` column.

    rank = 1 + (number of rows of the group whose ``metric`` is strictly ahead).
    With ``weight``, each row stands for that many equal rows. Rows with a null
    metric never qualify. ``n = 0`` keeps nothing.
    """
    candidates = df.where(F.col(metric).isNotNull())
    if n <= 0:
        return candidates.where(F.lit(False)).withColumn(rank_col, F.lit(None).cast("long"))
    if not by:
        return _global_top(candidates, metric, n, descending, rank_col, weight)
    return _grouped_top(candidates, metric, n, list(by), descending, rank_col, weight)


def _global_top(df: DataFrame, metric: str, n: int, descending: bool, rank_col: str, weight: str | None) -> DataFrame:
    order = _metric_order(metric, descending)
    w = F.col(weight) if weight else F.lit(1)
    # Rows per distinct value, combined map-side: a tie of any size is one row here.
    per_value = df.groupBy(metric).agg(F.sum(w).alias("_w"))
    # A value of rank <= n is among the n best distinct values (each counts at least
    # once), so a per-partition top-n over the distinct values finds them all.
    best = per_value.orderBy(order).limit(n)
    ahead = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = best.select(
        metric,
        (F.lit(1) + F.coalesce(F.sum("_w").over(ahead), F.lit(0))).cast("long").alias(rank_col),
    ).where(F.col(rank_col) <= n)
    return df.join(ranks, metric)


def _grouped_top(df: DataFrame, metric: str, n: int, by: list[str], descending: bool, rank_col: str, weight: str | None) -> DataFrame:
    order = _metric_order(metric, descending)
    w = F.col(weight) if weight else F.lit(1)
    # Rows per (group, value), combined map-side: a tie of any size is one row here.
    per_value = df.groupBy(*by, metric).agg(F.sum(w).alias("_w"))
    within = Window.partitionBy(*by).orderBy(order)
    # A value of rank <= n is among its group's n best distinct values; the
    # row_number() filter lets Spark cut each map partition to those per group.
    best = per_value.withColumn("_i", F.row_number().over(within)).where(F.col("_i") <= n)
    ahead = within.rowsBetween(Window.unboundedPreceding, -1)
    ranks = best.select(
        *[F.col(c).alias(f"_by_{i}") for i, c in enumerate(by)],
        F.col(metric).alias("_value"),
        (F.lit(1) + F.coalesce(F.sum("_w").over(ahead), F.lit(0))).cast("long").alias(rank_col),
    ).where(F.col(rank_col) <= n)
    # Rows keep their own values; the join key (group, value) of a huge tie is split by AQE.
    matches = [df[c].eqNullSafe(ranks[f"_by_{i}"]) for i, c in enumerate(by)] + [df[metric] == ranks["_value"]]
    condition = matches[0]
    for extra in matches[1:]:
        condition = condition & extra
    joined = df.join(ranks, condition)
    return joined.drop(*[f"_by_{i}" for i in range(len(by))], "_value")
