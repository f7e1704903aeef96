"""Keyed tables: a string-to-string store held as a DataFrame of ``(k, v, seq)``.

``kv_put`` is a bulk upsert: every store row and every write is a candidate and
per key the candidate with the largest ``seq`` wins; on equal ``seq`` the
greatest value in UTF-8 byte order wins. The winner is taken with
``max(struct(seq, v))``, a declarative aggregate that Spark combines inside each
map task, so a hot key that receives a tenth of all writes sends one row per
task to the shuffle. The result does not depend on row order or batching, and
applying a batch twice changes nothing.

``kv_get`` is a left join from the lookups to the store. Keys match exactly;
a null key never matches. Spark picks the join by the bytes of both sides, and
AQE splits a key that many reads ask for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


KV_COLUMNS = ("k", "v", "seq")


def _candidates(store: DataFrame, updates: DataFrame) -> DataFrame:
    return store.select(*KV_COLUMNS).unionByName(updates.select(*KV_COLUMNS))


def latest_per_key(rows: DataFrame) -> DataFrame:
    """``(k, v, seq)``: per key, the row with the largest seq; the greatest v among ties."""
    best = rows.groupBy("k").agg(F.max(F.struct("seq", "v")).alias("_best"))
    return best.select("k", F.col("_best.v").alias("v"), F.col("_best.seq").alias("seq"))


def kv_put(store: DataFrame, updates: DataFrame) -> DataFrame:
    """The store after applying ``updates``: one ``(k, v, seq)`` row per key of either table."""
    return latest_per_key(_candidates(store, updates))


def kv_get(keys: DataFrame, store: DataFrame, key: str = "k", with_seq: bool = False) -> DataFrame:
    """Every row of ``keys`` with the stored ``v`` (and ``seq``) of its key, null when absent.

    Store keys are unique. Spark picks the join by the bytes of both sides.
    """
    wanted = ["v", "seq"] if with_seq else ["v"]
    found = store.select(F.col("k").alias("_k"), *wanted)
    return keys.join(found, keys[key] == found["_k"], "left").drop("_k")


def latest_writes(updates: DataFrame) -> DataFrame:
    """``(k, v, seq, writes)``: the winning write per key and the number of distinct writes (update ids)."""
    return updates.groupBy("k").agg(
        F.max(F.struct("seq", "v")).alias("_best"),
        F.count_distinct("update_id").alias("writes"),
    ).select("k", F.col("_best.v").alias("v"), F.col("_best.seq").alias("seq"), "writes")


def changed_keys(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Keys whose ``(v, seq)`` changes when ``updates`` are applied, with old and new values.

    One shuffle on ``k``: the old row and the winner are both taken in the same
    aggregation, each partially combined per map task.
    """
    tagged = store.select("k", "v", "seq", F.lit(True).alias("_old")).unionByName(
        updates.select("k", "v", "seq", F.lit(False).alias("_old"))
    )
    per_key = tagged.groupBy("k").agg(
        F.max(F.struct("seq", "v")).alias("_new"),
        F.max(F.when(F.col("_old"), F.struct("seq", "v"))).alias("_prev"),
    )
    out = per_key.select(
        "k",
        F.col("_prev.v").alias("old_v"),
        F.col("_prev.seq").alias("old_seq"),
        F.col("_new.v").alias("new_v"),
        F.col("_new.seq").alias("new_seq"),
    )
    unchanged = F.col("old_v").eqNullSafe(F.col("new_v")) & F.col("old_seq").eqNullSafe(F.col("new_seq"))
    return out.where(~unchanged)


def distinct_writes(updates: DataFrame) -> DataFrame:
    """One row per ``update_id``: re-delivered writes repeat the whole row, so any copy will do."""
    return updates.dropDuplicates(["update_id"])


def stale_writes(store: DataFrame, updates: DataFrame) -> DataFrame:
    """``(update_id, k, seq, newest)`` for each write whose seq is below the newest seq of its key."""
    newest = _candidates(store, updates).groupBy("k").agg(F.max("seq").alias("newest"))
    writes = distinct_writes(updates).select("update_id", "k", "seq")
    joined = writes.join(newest, "k")
    return joined.where(F.col("seq") < F.col("newest")).select("update_id", "k", "seq", "newest")


def conflicting_writes(updates: DataFrame) -> DataFrame:
    """``(k, seq, values, chosen)`` for each (k, seq) written with two or more distinct values."""
    distinct_values = updates.select("k", "seq", "v").distinct()
    per_version = distinct_values.groupBy("k", "seq").agg(
        F.count(F.lit(1)).alias("values"),
        F.max("v").alias("chosen"),
    )
    return per_version.where(F.col("values") >= 2)


def write_counts(updates: DataFrame) -> DataFrame:
    """``(k, writes)``: the number of distinct writes per key."""
    ids = updates.select("k", "update_id").distinct()
    return ids.groupBy("k").agg(F.count(F.lit(1)).alias("writes"))


def lookup_hits(lookups: DataFrame, store: DataFrame, key: str = "k") -> DataFrame:
    """Every lookup with ``hit``: whether some store row has exactly its key (a null key never hits)."""
    marked = store.select("k").withColumn("v", F.lit(True))
    checked = kv_get(lookups, marked, key=key)
    return checked.withColumn("hit", F.coalesce(F.col("v"), F.lit(False))).drop("v")


def kv_put_with_changes(store: DataFrame, updates: DataFrame) -> DataFrame:
    """:func:`kv_put` with ``change``: 'added' for new keys, 'changed' where value or version differ, 'kept' otherwise."""
    newest = F.max(F.struct("seq", "v"))
    tagged = store.select(*KV_COLUMNS, F.lit(True).alias("_old")).unionByName(updates.select(*KV_COLUMNS, F.lit(False).alias("_old")))
    best = tagged.groupBy("k").agg(newest.alias("_best"), F.max(F.when(F.col("_old"), F.struct("seq", "v"))).alias("_before"))
    change = F.when(F.col("_before").isNull(), "added").when(F.col("_before") == F.col("_best"), "kept").otherwise("changed")
    return best.select("k", F.col("_best.v").alias("v"), F.col("_best.seq").alias("seq"), change.alias("change"))
