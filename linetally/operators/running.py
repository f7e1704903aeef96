"""Running aggregates over groups of any size.

Most groups fit in one task, and a window function folds them after a single
shuffle. It hands a whole group to one task, though, so groups with more rows than
a task's share are taken apart. There are fewer of them than partitions. Their rows
are range-partitioned by group and order, so a large group is spread over several
tasks. Each task folds its own stretch, and what a group has in the other stretches
is carried over. A partition boundary cuts at most one group, so the carried rows
are bounded by the number of partitions too, and they are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.columns import ColumnOrName, as_column
from linetally.session import materialize

Fold = Callable[[ColumnOrName], Column]


def _both(fold: Fold, carried: Column, own: Column) -> Column:
    """What ``fold`` gives over two stretches, from its results on each; null stands for a stretch without values."""
    if fold is F.sum:
        return F.coalesce(carried + own, carried, own)
    return {F.max: F.greatest, F.min: F.least}[fold](carried, own)


def _same_group(by: Sequence[str]) -> Column:
    """Whether a row is of the group that ``_of_0``, ``_of_1``... name; nulls are alike."""
    same = F.lit(True)
    for i, c in enumerate(by):
        same &= F.col(c).eqNullSafe(F.col(f"_of_{i}"))
    return same


def _group_names(by: Sequence[str]) -> list[Column]:
    return [F.col(c).alias(f"_of_{i}") for i, c in enumerate(by)]


def with_running(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    including: Mapping[str, tuple[Fold, ColumnOrName]] | None = None,
    before: Mapping[str, tuple[Fold, ColumnOrName]] | None = None,
    whole: Mapping[str, tuple[Fold, ColumnOrName]] | None = None,
) -> DataFrame:
    """``df`` with running aggregates per ``by`` group in the given total order.

    Each aggregate is a name with ``(F.sum | F.max | F.min, value)``. Those of
    ``including`` cover a group's rows up to and including the current one, those
    of ``before`` only earlier rows (null on the first), those of ``whole`` all rows
    of the group. Rows that are equal in the order take their turn in any order.
    Nulls in ``by`` form one group.
    """
    ends = {**dict.fromkeys(including or {}, 0), **dict.fromkeys(before or {}, -1), **dict.fromkeys(whole or {}, Window.unboundedFollowing)}
    folds = {**(including or {}), **(before or {}), **(whole or {})}

    def folded(rows: DataFrame, *within: str) -> DataFrame:
        group = Window.partitionBy(*within, *by).orderBy(*order)
        return rows.select("*", *[fold(as_column(value)).over(group.rowsBetween(Window.unboundedPreceding, ends[name])).alias(name) for name, (fold, value) in folds.items()])

    rows = materialize(df)
    # Fewer groups than partitions can have more than a partition's share of the rows.
    share = rows.count() / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = materialize(rows.groupBy(*_group_names(by)).agg(F.count("*").alias("_rows")).where(F.col("_rows") > share))
    if large.isEmpty():
        return folded(rows)
    others = rows.join(F.broadcast(large), _same_group(by), "left_anti")

    ranged = rows.join(F.broadcast(large), _same_group(by), "left_semi").repartitionByRange(*by, *order)
    stretches = materialize(ranged.withColumn("_stretch", F.spark_partition_id()))
    per_stretch = stretches.groupBy("_stretch", *by).agg(*[fold(as_column(value)).alias(name) for name, (fold, value) in folds.items()])
    stretches_of_group = Window.partitionBy(*by).orderBy("_stretch")
    carried = per_stretch.select(
        F.col("_stretch").alias("_of_stretch"),
        *_group_names(by),
        *[fold(name).over(stretches_of_group.rowsBetween(Window.unboundedPreceding, ends[name] if name in (whole or {}) else -1)).alias(f"_carried_{name}") for name, (fold, _) in folds.items()],
    )
    joined = folded(stretches, "_stretch").join(F.broadcast(carried), _same_group(by) & (F.col("_stretch") == F.col("_of_stretch")))
    complete = {name: F.col(f"_carried_{name}") if name in (whole or {}) else _both(fold, F.col(f"_carried_{name}"), F.col(name)) for name, (fold, _) in folds.items()}
    return folded(others).unionByName(joined.select(*df.columns, *[column.alias(name) for name, column in complete.items()]))


def with_number(df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], name: str = "number") -> DataFrame:
    """``df`` with each row's 1-based place within its ``by`` group, whatever the group's size."""
    return with_running(df, by, order, including={name: (F.sum, F.lit(1))})
