"""Helpers for tables of vectors: which ones are usable, whole-number components, and blocks that meet."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite_vector(vector: Column) -> Column:
    """Whether a vector is there and holds neither nulls nor non-finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def whole_numbers(vector: Column, scale: int, limit: int) -> Column:
    """``floor(scale * x)`` of every component, taken in double precision.

    Exact integer arithmetic needs bounded numbers: the query fails where a
    result is ``limit`` or more in size, instead of returning wrong sums.
    """
    scaled = F.transform(vector.cast("array<double>"), lambda x: F.floor(x * F.lit(float(scale))))
    message = F.lit(f"A vector has a component of {limit / scale:g} or more in size, too large for exact sums")
    return F.when(F.exists(scaled, lambda x: F.abs(x) >= limit), F.raise_error(message)).otherwise(scaled.cast("array<int>"))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64) -> np.ndarray:
    """The vectors as rows of ``width`` numbers, shorter ones filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), width), dtype=dtype)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def block_count(rows: int, block_rows: int) -> int:
    return max(1, -(-rows // block_rows))


def in_blocks(rows: DataFrame, id_column: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
    """``rows`` dealt to ``blocks`` blocks by their id, one copy for each of the ``others`` blocks they meet."""
    dealt = rows.withColumn(own, F.pmod(F.xxhash64(id_column), F.lit(blocks)).cast("int"))
    return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
