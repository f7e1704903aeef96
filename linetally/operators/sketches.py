"""Estimates in bounded memory: distinct counts, quantiles and heavy hitters.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``). The
  relative standard error ``rsd`` sets the register count (2^p registers with
  p = ceil(2 log2(1.106 / rsd))), i.e. the memory of each aggregation buffer;
  buffers merge across tasks, so nothing but the sketches is shuffled.
* Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary); with
  ``accuracy`` A the rank error is at most n / A and the answer is always one
  of the input values.
* Heavy hitters come from one ``approx_top_k`` sketch over every row. It keeps a
  bounded number of items with their counts, so what each task sends to the
  shuffle doesn't grow with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Relative standard errors that keep a 2-sigma (95%) interval inside the
# stated tolerance: 2% overall, 5% per group.
TOTAL_RSD = 0.008
PER_GROUP_RSD = 0.02


def approx_distinct(df: DataFrame, col: str, alias: str, rsd: float = TOTAL_RSD) -> DataFrame:
    """One row: an estimate of the number of distinct non-null values of ``col``, as a double."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias(alias))


def approx_distinct_by(df: DataFrame, key: str, col: str, alias: str, rsd: float = PER_GROUP_RSD) -> DataFrame:
    """Per ``key``: an estimate of the number of distinct non-null values of ``col``, as a double."""
    return df.groupBy(key).agg(F.approx_count_distinct(col, rsd).cast("double").alias(alias))


def approx_quantiles_by(
    df: DataFrame,
    key: str,
    value: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    accuracy: int = 1000,
) -> DataFrame:
    """Per ``key``: the exact row count ``n`` and approximate quantiles of ``value``."""
    q = F.percentile_approx(value, list(probabilities), accuracy)
    summary = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return summary.select(key, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def frequent_items(items: DataFrame, item: str, share: float, alias: str = "n_est", margin: float = 0.1, tracked: int = 10_000) -> DataFrame:
    """``(item, alias)``: every item that makes up at least ``share`` of all rows, with its estimated count.

    One sketch over all rows tracks up to ``tracked`` items. Items down to
    ``margin`` below the share are returned too, so an estimate that is a little
    low loses none.
    """
    most = int(1 / (share * (1 - margin))) + 1
    found = items.agg(F.expr(f"approx_top_k({item}, {most}, {tracked})").alias("_top"), F.count("*").alias("_total"))
    ranked = found.select("_total", F.explode("_top").alias("_top"))
    frequent = ranked.where(F.col("_top.count") >= F.col("_total") * (share * (1 - margin)))
    return frequent.select(F.col("_top.item").alias(item), F.col("_top.count").cast("double").alias(alias))
