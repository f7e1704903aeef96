"""A string key-value store kept as a table of ``(k, v, seq)``.

``SET`` and ``GET`` of a single-machine store become table operators: a bulk
upsert of a batch of writes, where the newest version of each key wins whatever
the arrival order, and a bulk lookup of a batch of keys, where a missing key
gives null. Each upsert saves the store as a new version in a new folder and
never overwrites the version it reads.

The remaining plans audit a write batch: the winning write per key, the keys
that change, the writes that arrived too late, versions written with different
values, the hottest keys, and lookup hit rates per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import utc_day
from linetally.operators import (
    changed_keys,
    conflicting_writes,
    kv_get,
    kv_get_as_of as get_as_of,
    kv_put,
    kv_value_history as value_history,
    latest_writes,
    lookup_hits,
    stale_writes,
    top_n_with_ties,
    write_counts,
)
from linetally.operators.keyed import kv_put_with_changes
from linetally.plans.common import KV_LOOKUPS, KV_STORE, KV_UPDATES, table
from linetally.session import materialize, work_dir
from linetally.sinks import check_output_path, read_text_lines, sink_kv_text
from linetally.sources.files import list_dirs

HOT_KEYS_N = 20

# ---------------------------------------------------------------------------
# DataFrame-level jobs


def save_store_version(store: DataFrame, updates: DataFrame, output: str) -> DataFrame:
    """Apply ``updates`` to ``store`` and save the new store to ``output``; returns the saved table.

    ``output`` must be a new location: writing over the version being read is refused.
    """
    check_output_path(store, output)
    check_output_path(updates, output)
    # The upsert leaves rows hash-partitioned by key; sorting each partition by key
    # gives every file narrow key ranges per row group for later selective reads.
    kv_put(store, updates).sortWithinPartitions("k").write.mode("errorifexists").parquet(output)
    return store.sparkSession.read.parquet(output)


def lookup_daily_hits(lookups: DataFrame, store: DataFrame) -> DataFrame:
    """``(day, lookups, hits, misses)`` per UTC day of ``asked_at``."""
    checked = lookup_hits(lookups, store).select(utc_day("asked_at").alias("day"), "hit")
    per_day = checked.groupBy("day").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.count(F.when(F.col("hit"), F.lit(1))).alias("hits"),
    )
    return per_day.withColumn("misses", F.col("lookups") - F.col("hits"))


VERSION_FOLDER = "version="


def save_monthly_versions(store: DataFrame, updates: DataFrame, output: str) -> None:
    """Save ``store`` as version 0 and, after each UTC month's writes, the next version, each to ``<output>/version=<n>``.

    Every version is a complete store that can be looked up by itself. Its rows
    also tell the month and what the version changed. An existing version is never
    written over: the job fails instead.
    """
    spark = store.sparkSession
    dated = updates.withColumn("month", F.trunc(utc_day("updated_at"), "month"))
    months = [r.month for r in dated.select("month").distinct().orderBy("month").collect()]
    first = store.select("k", "v", "seq", F.lit("kept").alias("change"), F.lit(None).cast("date").alias("month"))
    first.write.mode("errorifexists").parquet(f"{output}/{VERSION_FOLDER}0")
    for version, month in enumerate(months, 1):
        before = spark.read.parquet(f"{output}/{VERSION_FOLDER}{version - 1}")
        after = kv_put_with_changes(before, dated.where(F.col("month") == F.lit(month))).withColumn("month", F.lit(month))
        after.sortWithinPartitions("k").write.mode("errorifexists").parquet(f"{output}/{VERSION_FOLDER}{version}")


def saved_versions(spark: SparkSession, output: str) -> DataFrame:
    """``(version, month, rows, added, changed)`` of the versions saved under ``output``, told from the saved tables."""
    numbers = sorted(int(name[len(VERSION_FOLDER):]) for name in list_dirs(spark, output) if name.startswith(VERSION_FOLDER))
    versions = spark.createDataFrame([(n,) for n in numbers], "number long")
    saved = spark.read.option("basePath", output).parquet(*[f"{output}/{VERSION_FOLDER}{n}" for n in numbers])
    counts = saved.groupBy("version").agg(
        F.max("month").alias("month"),
        F.count("*").alias("rows"),
        F.count_if(F.col("change") == "added").alias("added"),
        F.count_if(F.col("change") == "changed").alias("changed"),
    )
    # A store without keys has a version, but no rows to count.
    listed = versions.join(counts, F.col("number") == F.col("version"), "left")
    return listed.select(F.col("number").alias("version"), "month", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "added", "changed")])


# ---------------------------------------------------------------------------
# Queries over a folder of tables


def kv_put_job(spark: SparkSession, folder: str) -> DataFrame:
    """The store after the write batch, saved as a new version: ``(k, v, seq)``."""
    store, updates = table(spark, folder, KV_STORE), table(spark, folder, KV_UPDATES)
    return save_store_version(store, updates, work_dir(spark, "kv-store-version"))


def kv_get_job(spark: SparkSession, folder: str) -> DataFrame:
    """``(request_id, k, v)`` for every lookup; v is null for a missing or null key."""
    lookups = table(spark, folder, KV_LOOKUPS).select("request_id", "k")
    return kv_get(lookups, table(spark, folder, KV_STORE))


def kv_put_then_get(spark: SparkSession, folder: str) -> DataFrame:
    """``(request_id, k, v, seq)``: every lookup answered from the store after the write batch."""
    updated = kv_put(table(spark, folder, KV_STORE), table(spark, folder, KV_UPDATES))
    lookups = table(spark, folder, KV_LOOKUPS).select("request_id", "k")
    return kv_get(lookups, updated, with_seq=True)


def kv_get_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """``(request_id, k, asked_at, v, seq)``: every lookup answered with what the key held when it was asked."""
    lookups = table(spark, folder, KV_LOOKUPS).select("request_id", "k", "asked_at")
    return get_as_of(lookups, table(spark, folder, KV_STORE), table(spark, folder, KV_UPDATES))


def kv_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """``(k, v, seq, valid_from, valid_to)``: every value each key has held, and when."""
    return value_history(table(spark, folder, KV_STORE), table(spark, folder, KV_UPDATES))


def kv_store_versions(spark: SparkSession, folder: str) -> DataFrame:
    """``(version, month, rows, added, changed)``: the store saved after each month's writes, listed from what was saved."""
    output = work_dir(spark, "kv-versions")
    save_monthly_versions(table(spark, folder, KV_STORE), table(spark, folder, KV_UPDATES), output)
    return saved_versions(spark, output)


def export_kv_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write the store as ``k<TAB>v`` lines and return the lines read back: ``(line)``."""
    path = work_dir(spark, "kv-export")
    sink_kv_text(table(spark, folder, KV_STORE), "k", "v", path)
    return read_text_lines(spark, path).select("line")


def kv_latest_writes(spark: SparkSession, folder: str) -> DataFrame:
    """``(k, v, seq, writes)``: the winning write per key of the batch, store ignored."""
    return latest_writes(table(spark, folder, KV_UPDATES))


def kv_changed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """``(k, old_v, old_seq, new_v, new_seq)`` for keys the batch changes or adds."""
    return changed_keys(table(spark, folder, KV_STORE), table(spark, folder, KV_UPDATES))


def kv_stale_writes(spark: SparkSession, folder: str) -> DataFrame:
    """``(update_id, k, seq, newest)`` for writes older than the key's newest version."""
    return stale_writes(table(spark, folder, KV_STORE), table(spark, folder, KV_UPDATES))


def kv_conflicting_writes(spark: SparkSession, folder: str) -> DataFrame:
    """``(k, seq, values, chosen)`` for versions written with several distinct values."""
    return conflicting_writes(table(spark, folder, KV_UPDATES))


def kv_hot_keys(spark: SparkSession, folder: str, n: int = HOT_KEYS_N) -> DataFrame:
    """``(k, writes, rank)``: the ``n`` most written keys, ties kept."""
    counts = materialize(write_counts(table(spark, folder, KV_UPDATES)))
    return top_n_with_ties(counts, "writes", n).select("k", "writes", "rank")


def kv_lookup_daily_hits(spark: SparkSession, folder: str) -> DataFrame:
    """``(day, lookups, hits, misses)`` of the lookups per UTC day."""
    return lookup_daily_hits(table(spark, folder, KV_LOOKUPS), table(spark, folder, KV_STORE))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results

_CANDIDATES = "SELECT k, v, seq FROM kv_store UNION ALL SELECT k, v, seq FROM kv_updates"

KV_PUT_SQL = (
    "SELECT k, arg_max(v, (seq, v)) AS v, max(seq) AS seq FROM "
    f"({_CANDIDATES}) GROUP BY k"
)

KV_GET_SQL = "SELECT l.request_id, l.k, s.v FROM kv_lookups l LEFT JOIN kv_store s ON l.k = s.k"

KV_PUT_THEN_GET_SQL = f"SELECT l.request_id, l.k, s.v, s.seq FROM kv_lookups l LEFT JOIN ({KV_PUT_SQL}) s ON l.k = s.k"

EXPORT_KV_TEXT_SQL = "SELECT k || chr(9) || v AS line FROM kv_store"

KV_LATEST_WRITES_SQL = (
    "SELECT k, arg_max(v, (seq, v)) AS v, max(seq) AS seq, count(DISTINCT update_id) AS writes "
    "FROM kv_updates GROUP BY k"
)

KV_CHANGED_KEYS_SQL = (
    "SELECT n.k, o.v AS old_v, o.seq AS old_seq, n.v AS new_v, n.seq AS new_seq "
    f"FROM ({KV_PUT_SQL}) n LEFT JOIN kv_store o USING (k) "
    "WHERE o.k IS NULL OR o.v IS DISTINCT FROM n.v OR o.seq IS DISTINCT FROM n.seq"
)

KV_STALE_WRITES_SQL = (
    "SELECT DISTINCT u.update_id, u.k, u.seq, m.newest FROM kv_updates u "
    f"JOIN (SELECT k, max(seq) AS newest FROM ({_CANDIDATES}) GROUP BY k) m USING (k) WHERE u.seq < m.newest"
)

KV_CONFLICTING_WRITES_SQL = (
    "SELECT k, seq, count(DISTINCT v) AS values, max(v) AS chosen FROM kv_updates GROUP BY k, seq "
    "HAVING count(DISTINCT v) >= 2"
)

KV_HOT_KEYS_SQL = (
    "SELECT k, writes, rank() OVER (ORDER BY writes DESC) AS rank FROM "
    "(SELECT k, count(DISTINCT update_id) AS writes FROM kv_updates GROUP BY k) "
    f"QUALIFY rank <= {HOT_KEYS_N}"
)

KV_LOOKUP_DAILY_HITS_SQL = (
    "SELECT day, count(*) AS lookups, count(*) FILTER (WHERE hit) AS hits, count(*) FILTER (WHERE NOT hit) AS misses "
    "FROM (SELECT CAST(timezone('UTC', l.asked_at) AS DATE) AS day, s.k IS NOT NULL AS hit "
    "FROM kv_lookups l LEFT JOIN kv_store s ON l.k = s.k) GROUP BY day"
)

KV_GET_AS_OF_SQL = (
    "WITH candidates AS (SELECT k, v, seq, NULL::TIMESTAMPTZ AS at FROM kv_store UNION ALL SELECT k, v, seq, updated_at FROM kv_updates) "
    "SELECT l.request_id, l.k, l.asked_at, arg_max(c.v, (c.seq, c.v)) AS v, max(c.seq) AS seq FROM kv_lookups l "
    "LEFT JOIN candidates c ON l.k = c.k AND (c.at IS NULL OR c.at <= l.asked_at) GROUP BY ALL"
)

_MOMENTS = (
    "SELECT k, NULL::TIMESTAMPTZ AS moment, v, seq FROM kv_store UNION ALL "
    "SELECT k, updated_at, arg_max(v, (seq, v)), max(seq) FROM kv_updates GROUP BY k, updated_at"
)

KV_VALUE_HISTORY_SQL = (
    "SELECT k, held.v AS v, held.seq AS seq, moment AS valid_from, lead(moment) OVER (PARTITION BY k ORDER BY moment NULLS FIRST) AS valid_to FROM "
    "(SELECT *, lag(held) OVER (PARTITION BY k ORDER BY moment NULLS FIRST) AS earlier FROM "
    "(SELECT k, moment, max({'seq': seq, 'v': v}) OVER (PARTITION BY k ORDER BY moment NULLS FIRST) AS held "
    f"FROM ({_MOMENTS}))) WHERE held IS DISTINCT FROM earlier"
)

KV_STORE_VERSIONS_SQL = (
    "WITH w AS (SELECT k, v, seq, CAST(date_trunc('month', timezone('UTC', updated_at)) AS DATE) AS month FROM kv_updates "
    "UNION ALL SELECT k, v, seq, NULL FROM kv_store), "
    "months AS (SELECT month, row_number() OVER (ORDER BY month NULLS FIRST) - 1 AS version FROM (SELECT DISTINCT month FROM w UNION SELECT NULL)), "
    "held AS (SELECT m.version, m.month, k, max({'seq': seq, 'v': v}) AS held FROM months m JOIN w ON w.month IS NULL OR w.month <= m.month GROUP BY ALL), "
    "compared AS (SELECT h.version, h.held, p.held AS earlier FROM held h LEFT JOIN held p ON p.k = h.k AND p.version = h.version - 1) "
    "SELECT m.version, m.month, count(c.version) AS rows, count(*) FILTER (WHERE m.version > 0 AND c.version IS NOT NULL AND earlier IS NULL) AS added, "
    "count(*) FILTER (WHERE earlier IS NOT NULL AND held IS DISTINCT FROM earlier) AS changed "
    "FROM months m LEFT JOIN compared c USING (version) GROUP BY ALL"
)
