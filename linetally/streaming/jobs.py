"""The batch jobs kept up to date from streams of landed rows.

Every job reads its input with Structured Streaming (a folder where Parquet
files land), keeps its durable progress in ``<state>/checkpoint`` and writes
its results with ``foreachBatch`` into a table under ``<state>`` that a rerun
of the same batch id rewrites identically (see :mod:`linetally.streaming.tables`).
A job stopped at any point and started again with the same state folder
resumes where it stopped; no input row is lost or counted twice.

Each ``start_*`` function starts the query and returns the ``StreamingQuery``;
``trigger`` is passed to ``DataStreamWriter.trigger`` (by default
``availableNow``, which processes what has landed and stops). Each ``*_result``
function reads the job's current result table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.functions import SPACE, field_count, fields, utc_day, utc_hour
from linetally.operators import bad_cost_lines, count_and_total, kv_get, kv_put, latest_per_key, valid_costs, word_count
from linetally.plans.articles import TOP_ARTICLES_N, ranked_lines, top_ranked
from linetally.plans.words import daily_word_counts
from linetally.streaming.tables import AppendTable, VersionedTable

AVAILABLE_NOW = {"availableNow": True}

WORD_COUNT_SCHEMA = "word string, n bigint"
DAILY_WORD_COUNT_SCHEMA = "day date, word string, n bigint"
ACCOUNT_TOTALS_SCHEMA = "account string, n bigint, total double"
RANKING_SCHEMA = "user_count bigint, payload string, pos bigint"
DAYS_SCHEMA = "day date, latest timestamp"
STORE_SCHEMA = "k string, v string, seq bigint"
LINE_SCHEMA = "source_file string, byte_offset bigint, line string, file_time timestamp"

# Partitions of the line table, over which files are spread by a hash of their names.
FILE_GROUPS = 64


def _start(stream: DataFrame, on_batch, state: str, trigger: dict | None, output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(on_batch).option("checkpointLocation", f"{state}/checkpoint")
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; a failed batch raises here."""
    query.awaitTermination()


# ---------------------------------------------------------------------------
# Word counts


def _start_totals(totals: DataFrame, state: str, trigger: dict | None) -> StreamingQuery:
    """Keep an aggregation of a stream up to date: each batch writes the rows it changed.

    Spark's own streaming aggregation holds the totals, so a batch costs what it
    changes, however many batches came before it.
    """
    changed = AppendTable(totals.sparkSession, f"{state}/totals")
    return _start(totals, lambda batch, batch_id: changed.write_batch(batch, batch_id), state, trigger, output_mode="update")


def _newest_totals(spark: SparkSession, state: str, schema: str, keys: tuple[str, ...]) -> DataFrame:
    """Every key with the values that the last batch to change it wrote."""
    changed = AppendTable(spark, f"{state}/totals").read(with_batch=True)
    if changed is None:
        return spark.createDataFrame([], schema)
    values = [c for c in changed.columns if c not in (*keys, "batch")]
    newest = changed.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_newest"))
    return newest.select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in values])


def start_word_count(lines: DataFrame, state: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``(word, n)`` totals of a stream of text lines in ``<state>/totals``."""
    return _start_totals(word_count(lines), state, trigger)


def word_count_result(spark: SparkSession, state: str) -> DataFrame:
    return _newest_totals(spark, state, WORD_COUNT_SCHEMA, ("word",))


def start_daily_word_count(lines: DataFrame, state: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``(day, word, n)`` totals; a late row always adds to the day of its file time."""
    return _start_totals(daily_word_counts(lines), state, trigger)


def daily_word_count_result(spark: SparkSession, state: str) -> DataFrame:
    return _newest_totals(spark, state, DAILY_WORD_COUNT_SCHEMA, ("day", "word"))


def start_windowed_word_count(
    lines: DataFrame,
    state: str,
    window: str = "1 hour",
    lateness: str = "2 hours",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Hourly ``(window_start, window_end, word, n)`` over file time, each hour emitted once when closed.

    The watermark trails the largest file time seen by ``lateness``; an hour is
    written once, when the watermark passes its end, and is never rewritten.
    Spark drops a row whose hour ended before the watermark of the previous
    batch; a row between that and the current watermark still counts, in an
    hour written in the same batch.
    """
    windows = AppendTable(lines.sparkSession, f"{state}/windows")
    tokens = lines.withWatermark("file_time", lateness).select(
        F.window("file_time", window).alias("w"), F.explode(fields("line", SPACE)).alias("word")
    )
    counts = tokens.groupBy("w", "word").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n"
    )
    return _start(counts, lambda batch, batch_id: windows.write_batch(batch, batch_id), state, trigger)


def windowed_word_count_result(spark: SparkSession, state: str) -> DataFrame:
    found = AppendTable(spark, f"{state}/windows").read()
    if found is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, word string, n bigint")
    return found.select("window_start", "window_end", "word", "n")


def arrival_day(source_file: str = "source_file", file_time: str = "file_time") -> Column:
    """The day a file arrived: the first folder of its path named like a date, or else the UTC day of its time."""
    folders = F.slice(F.split(source_file, "/"), 1, F.size(F.split(source_file, "/")) - 1)
    dates = F.transform(folders, lambda name: F.when(name.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), name.try_cast("date")))
    return F.coalesce(F.get(F.filter(dates, lambda day: day.isNotNull()), F.lit(0)), utc_day(file_time))


def start_late_word_report(lines: DataFrame, state: str, lateness: str = "24 hours", trigger: dict | None = None) -> StreamingQuery:
    """Report the lines that come too late for the hourly word count, per hour, in ``<state>/late``.

    Arrival days take their turn one after the other. A day's watermark trails the
    latest file time of all days before it by ``lateness``, and a line is late when
    its hour ended by then. The latest time of each day is saved, so days may be
    spread over batches in any way, and a restart reports no line twice.
    """
    spark = lines.sparkSession
    late, days = AppendTable(spark, f"{state}/late"), VersionedTable(spark, f"{state}/days", DAYS_SCHEMA)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select(arrival_day().alias("day"), "file_time", utc_hour("file_time").alias("hour"), F.coalesce(field_count("line", SPACE), F.lit(0)).alias("tokens"))

        def latest_times(prior: DataFrame | None, rows: DataFrame) -> DataFrame:
            fresh = rows.select("day", F.col("file_time").alias("latest"))
            known = fresh if prior is None else fresh.unionByName(prior)
            return known.groupBy("day").agg(F.max("latest").alias("latest"))

        days.apply_batch(batch_id, latest_times, arrived)
        # One row per day.
        earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        watermarks = days.read(batch_id).select("day", (F.max("latest").over(earlier) - F.expr(f"INTERVAL {lateness}")).alias("watermark"))
        dropped = arrived.join(F.broadcast(watermarks), "day").where(F.col("hour") + F.expr("INTERVAL 1 HOUR") <= F.col("watermark"))
        late.write_batch(dropped.groupBy("hour").agg(F.count("*").alias("lines"), F.sum("tokens").alias("tokens")), batch_id)

    return _start(lines, on_batch, state, trigger)


def late_word_report_result(spark: SparkSession, state: str) -> DataFrame:
    """``(hour, lines, tokens)``: the lines that came too late and the words in them."""
    found = AppendTable(spark, f"{state}/late").read()
    if found is None:
        return spark.createDataFrame([], "hour timestamp, lines bigint, tokens bigint")
    return found.groupBy("hour").agg(F.sum("lines").alias("lines"), F.sum("tokens").alias("tokens"))


# ---------------------------------------------------------------------------
# Audience lists


def start_top_articles(lines: DataFrame, state: str, n: int = TOP_ARTICLES_N, trigger: dict | None = None) -> StreamingQuery:
    """Republish the top-``n`` ranking with ties after each batch.

    A line outside the top ``n`` of the rows seen so far has ``n`` lines
    strictly ahead of it, and keeps them as more rows arrive; so the current
    ranking plus the new batch is all the state the next ranking needs.
    """
    ranking = VersionedTable(lines.sparkSession, f"{state}/ranking", RANKING_SCHEMA)

    def step(prior: DataFrame | None, batch: DataFrame) -> DataFrame:
        candidates = ranked_lines(batch)
        if prior is not None:
            candidates = prior.select("user_count", "payload").unionByName(candidates)
        return top_ranked(candidates, n)

    return _start(lines, lambda batch, batch_id: ranking.apply_batch(batch_id, step, batch), state, trigger)


def top_articles_result(spark: SparkSession, state: str) -> DataFrame:
    return VersionedTable(spark, f"{state}/ranking", RANKING_SCHEMA).read_or_empty()


# ---------------------------------------------------------------------------
# Cost records


def start_cost_ingest(lines: DataFrame, state: str, trigger: dict | None = None) -> StreamingQuery:
    """Append good records to ``<state>/records`` and bad lines with a reason to ``<state>/quarantine``."""
    spark = lines.sparkSession
    records, quarantine = AppendTable(spark, f"{state}/records"), AppendTable(spark, f"{state}/quarantine")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            records.write_batch(valid_costs(batch, keep=("source_file", "byte_offset")), batch_id)
            quarantine.write_batch(bad_cost_lines(batch), batch_id)
        finally:
            batch.unpersist()

    return _start(lines, on_batch, state, trigger)


def cost_ingest_result(spark: SparkSession, state: str) -> DataFrame:
    found = AppendTable(spark, f"{state}/records").read()
    if found is None:
        return spark.createDataFrame([], "source_file string, byte_offset bigint, account string, cost double")
    return found.select("source_file", "byte_offset", "account", "cost")


def start_account_totals(lines: DataFrame, state: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``(account, n, total)`` over the valid records of a stream of cost lines."""
    return _start_totals(count_and_total(valid_costs(lines), "account", "cost"), state, trigger)


def account_totals_result(spark: SparkSession, state: str) -> DataFrame:
    return _newest_totals(spark, state, ACCOUNT_TOTALS_SCHEMA, ("account",))


# ---------------------------------------------------------------------------
# Key-value store


def start_kv_upsert(updates: DataFrame, state: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the newest write of every key of a stream; the result doesn't depend on the order of arrival."""
    return _start_totals(latest_per_key(updates), state, trigger)


def kv_upsert_result(spark: SparkSession, state: str, store: DataFrame) -> DataFrame:
    """The current store: ``store`` with every applied write merged in."""
    return kv_put(store, _newest_totals(spark, state, STORE_SCHEMA, ("k",)))


def start_kv_get(lookups: DataFrame, store: DataFrame, state: str, trigger: dict | None = None) -> StreamingQuery:
    """Answer each batch of lookups against ``store`` and append ``(request_id, k, v)`` to ``<state>/answers``."""
    answers = AppendTable(lookups.sparkSession, f"{state}/answers")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        answers.write_batch(kv_get(batch.select("request_id", "k"), store), batch_id)

    return _start(lookups, on_batch, state, trigger)


def kv_get_result(spark: SparkSession, state: str) -> DataFrame:
    found = AppendTable(spark, f"{state}/answers").read()
    if found is None:
        return spark.createDataFrame([], "request_id bigint, k string, v string")
    return found.select("request_id", "k", "v")


# ---------------------------------------------------------------------------
# Line loading


def _line_table(spark: SparkSession, state: str) -> AppendTable:
    return AppendTable(spark, f"{state}/lines", f"{LINE_SCHEMA}, file_group int", "file_group")


def start_line_load(lines: DataFrame, state: str, trigger: dict | None = None) -> StreamingQuery:
    """Append newly landed lines to ``<state>/lines``, one row per (source_file, byte_offset).

    The line table itself tells which lines are known, so the stream keeps no state
    of its own. It is partitioned by a hash of the file name, and a batch is compared
    only with the partitions of its own files.
    """
    spark = lines.sparkSession
    loaded = _line_table(spark, state)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        grouped = batch.withColumn("file_group", F.pmod(F.xxhash64("source_file"), F.lit(FILE_GROUPS)).cast("int"))
        fresh, known = grouped.dropDuplicates(["source_file", "byte_offset"]), loaded.read(before_batch=batch_id)
        if known is not None:
            groups = [r.file_group for r in grouped.select("file_group").distinct().collect()]
            old = known.where(F.col("file_group").isin(groups)).select(F.col("source_file").alias("_file"), F.col("byte_offset").alias("_offset"))
            same = F.col("source_file").eqNullSafe(F.col("_file")) & F.col("byte_offset").eqNullSafe(F.col("_offset"))
            fresh = fresh.join(old, same, "left_anti")
        loaded.write_batch(fresh, batch_id)

    return _start(lines, on_batch, state, trigger)


def line_load_result(spark: SparkSession, state: str) -> DataFrame:
    found = _line_table(spark, state).read()
    if found is None:
        return spark.createDataFrame([], LINE_SCHEMA)
    return found.select("source_file", "byte_offset", "line", "file_time")
