"""The values of a keyed table over time: what a key held at a moment, and when it changed.

A key holds the newest of its store row and the writes sent so far: the largest
``seq``, and among equal ones the greatest value. A write that was sent late with
an old version therefore changes nothing. Rows of a key are put in order of time,
and a running maximum carries the newest value along; a key with a large share of
all rows is split by time over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.running import with_running


def kv_get_as_of(lookups: DataFrame, store: DataFrame, writes: DataFrame, at: str = "asked_at", sent_at: str = "updated_at") -> DataFrame:
    """Every row of ``lookups`` with the ``v`` and ``seq`` that its key ``k`` held at the time ``at``.

    ``store`` holds the values before any write. A write counts from its own
    moment on. Both values are null for a key without a value at that time and for
    a null key; a lookup without a time is answered from the store alone.
    """
    value = F.struct("seq", "v").alias("value")
    asked = F.struct(*[F.col(c) for c in lookups.columns])
    none = F.lit(None)
    # At the same moment, values take effect before lookups are answered.
    events = (
        store.select("k", none.cast("timestamp").alias("moment"), F.lit(0).alias("turn"), value)
        .unionByName(writes.select("k", F.col(sent_at).alias("moment"), F.lit(0).alias("turn"), value))
        .unionByName(lookups.select("k", F.col(at).alias("moment"), F.lit(1).alias("turn"), asked.alias("lookup")), allowMissingColumns=True)
    )
    held = with_running(events, ["k"], ["moment", "turn"], including={"held": (F.max, "value")})
    return held.where(F.col("turn") == 1).select("lookup.*", F.col("held.v").alias("v"), F.col("held.seq").alias("seq"))


def kv_value_history(store: DataFrame, writes: DataFrame, sent_at: str = "updated_at") -> DataFrame:
    """``(k, v, seq, valid_from, valid_to)``: one row per period in which a key holds the same value and version.

    ``valid_from`` is null for values of the store, ``valid_to`` for those still held.
    Writes of one moment take effect together, so no period is empty.
    """
    moments = store.select("k", F.lit(None).cast("timestamp").alias("moment"), "seq", "v").unionByName(
        writes.select("k", F.col(sent_at).alias("moment"), "seq", "v")
    )
    newest = moments.groupBy("k", "moment").agg(F.max(F.struct("seq", "v")).alias("value"))
    held = with_running(newest, ["k"], ["moment"], including={"held": (F.max, "value")}, before={"earlier": (F.max, "value")})
    periods = held.where(~F.col("held").eqNullSafe(F.col("earlier"))).select("k", "held.v", "held.seq", F.col("moment").alias("valid_from"))
    return with_running(periods, ["k"], [F.col("valid_from").desc()], before={"valid_to": (F.min, "valid_from")})
