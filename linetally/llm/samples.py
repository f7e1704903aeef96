"""Bounded samples of labelled rows to fit a model on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_share(id_column: str, parts: int) -> Column:
    """A fixed part number, 0 to ``parts - 1``, of each id: the crc32 of its text modulo ``parts``."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % parts, F.lit(0))


def balanced_sample(rows: DataFrame, label: str, id_column: str, per_label: int, salt: str = "sample") -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of the id, and all rows of rarer labels.

    The number of labels must be small: their counts pass through the driver. A
    sample of a sample needs a ``salt`` of its own; with the same one, the rows
    drawn first would all be drawn again.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    shares = F.create_map(*[F.lit(x) for value, count in counts.items() for x in (value, min(1.0, per_label / count))])
    draw = F.pmod(F.xxhash64(F.col(id_column), F.lit(salt)), F.lit(1_000_000)) / 1_000_000
    return rows.where(F.col(label).isNotNull() & (draw < shares[F.col(label)]))
