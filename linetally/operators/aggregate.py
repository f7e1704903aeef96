"""Per-key aggregation.

All aggregates here are Spark built-ins with partial (map-side) aggregation, so
a key that holds a large share of the rows is combined inside every map task
before the shuffle. The exceptions are operators whose *output* holds a whole
group in one row (``group_sorted_values``): there the row itself is the size of
the group, and the secondary sort (``sorted_by_key_and_value``) is the form
that never holds a group in one place.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.running import with_running


def sum_by_key(df: DataFrame, key: str, value: str, total: str = "total") -> DataFrame:
    """``(key, total)``: the sum of ``value`` per key, as a 64-bit integer for integral input."""
    return df.groupBy(key).agg(F.sum(value).alias(total))


def group_sorted_values(df: DataFrame, key: str, value: str, values: str = "values") -> DataFrame:
    """``(key, values)``: each key with all its values in ascending order, duplicates kept.

    Doubles sort numerically with NaN last and -0.0 next to 0.0.
    """
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(values))


def count_and_total(df: DataFrame, key: str, value: str, by: tuple[str, ...] = ()) -> DataFrame:
    """``(*by, key, n, total)``: the number of rows and the sum of ``value`` per key.

    NaN and infinities propagate through the sum as arithmetic does.
    """
    return df.groupBy(*by, key).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))


def value_summary(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, n, min_cost, max_cost, total, mean)`` per key; NaN ranks above every number."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(value).alias("min_cost"),
        F.max(value).alias("max_cost"),
        F.sum(value).alias("total"),
    ).withColumn("mean", F.col("total") / F.col("n"))


def exact_quantiles(df: DataFrame, key: str, value: str, percents: Mapping[str, int]) -> DataFrame:
    """``(key, n, *percents)``: for each named percentage ``p``, the value at 1-based position ``ceil(n * p / 100)`` of the key's sorted values.

    Equal values are counted before they are sorted, so a value that a key repeats
    many times is one row, and the positions reached so far are carried over tasks,
    so no task holds all values of a key. NaN sorts last; -0.0 counts as 0.0.
    """
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_copies"))
    placed = with_running(counted, [key], [value], including={"_upto": (F.sum, "_copies")}, whole={"n": (F.sum, "_copies")})
    at = {name: F.when(F.col("_upto") * 100 >= F.col("n") * percent, F.col(value)) for name, percent in percents.items()}
    return placed.groupBy(key, "n").agg(*[F.min(found).alias(name) for name, found in at.items()])


# A key is common if it has more than this part of everything, so there are always fewer common keys.
COMMON_KEYS = 100_000


def join_totals(df: DataFrame, totals: Mapping[str, tuple[str, DataFrame]], everything: int | None, common_keys: int = COMMON_KEYS) -> DataFrame:
    """``df`` with the total of each row's keys; rows with a key that has none are dropped.

    ``totals`` maps a key column to the name of its total and a table of both with one row
    per key, and ``everything`` is the sum of the totals. The few keys that make up much of
    it are broadcast, which takes fewer than ``common_keys`` rows at any data size; only rows
    of other keys are shuffled, so a common key never gathers in one task either.
    """
    for key, (total, per_key) in totals.items():
        df = df.join(F.broadcast(per_key.where(F.col(total) * common_keys > F.lit(everything))), key, "left")
    for key, (total, per_key) in totals.items():
        others = df.where(F.col(total).isNull()).drop(total)
        df = df.where(F.col(total).isNotNull()).unionByName(others.join(per_key, key))
    return df


# Largest number of rows one generated array may hold when expanding counts.
EXPAND_CHUNK = 10_000


def expand_counts(df: DataFrame, count: str) -> DataFrame:
    """One row per unit of ``count`` for each row of ``df`` (``count`` dropped).

    Rows are expanded in chunks of at most ``EXPAND_CHUNK`` copies, and the
    chunk descriptors are spread round-robin before the final expansion, so a
    row standing for a billion equal records never builds one large array or
    lands on one task.
    """
    columns = [c for c in df.columns if c != count]
    chunks = df.select(
        *columns,
        F.col(count).cast("long").alias("_c"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(count) - 1) / F.lit(EXPAND_CHUNK)).cast("long"))).alias("_k"),
    )
    sized = chunks.select(*columns, F.least(F.lit(EXPAND_CHUNK).cast("long"), F.col("_c") - F.col("_k") * F.lit(EXPAND_CHUNK)).alias("_n"))
    spread_out = sized.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return spread_out.select(*columns, F.explode(F.array_repeat(F.lit(True), F.col("_n").cast("int"))).alias("_copy")).drop("_copy")
