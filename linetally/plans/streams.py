"""Streaming and incremental plans over a folder of tables.

Each function treats the named table file of ``folder`` as landed input of a
stream, runs the streaming job until everything available is processed (an
``availableNow`` trigger), and returns the job's result table. The state of a
run -- Spark's checkpoint and the result tables -- lives in a fresh folder
under the session's checkpoint location; pointing a job at an existing state
folder resumes it instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import word_count
from linetally.plans.common import ARTICLE_USER_LINES, COST_LINES, KV_LOOKUPS, KV_STORE, KV_UPDATES, TEXT_LINES, TOKENS_SQL, table
from linetally.session import work_dir
from linetally.sources import landed_files
from linetally.streaming import jobs


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``folder``, one Parquet file or a folder of them, read as a stream of landed files."""
    # A stream takes a folder or a pattern, and this pattern matches the table's own path in either form.
    path = f"{folder.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
    return landed_files(spark, path, "*", table(spark, folder, name).schema, max_files_per_trigger)


def streaming_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, n)`` kept up to date from a stream of text lines."""
    state = work_dir(spark, "stream-word-count")
    jobs.run_to_end(jobs.start_word_count(table_stream(spark, folder, TEXT_LINES), state))
    return jobs.word_count_result(spark, state)


def streaming_daily_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """``(day, word, n)`` kept up to date; late files add to their own day."""
    state = work_dir(spark, "stream-daily-word-count")
    jobs.run_to_end(jobs.start_daily_word_count(table_stream(spark, folder, TEXT_LINES), state))
    return jobs.daily_word_count_result(spark, state)


def streaming_windowed_word_count_with_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """``(window_start, window_end, word, n)`` for each hour of file time closed by the watermark."""
    state = work_dir(spark, "stream-windowed-word-count")
    jobs.run_to_end(jobs.start_windowed_word_count(table_stream(spark, folder, TEXT_LINES), state))
    return jobs.windowed_word_count_result(spark, state)


def streaming_word_count_late_report(spark: SparkSession, folder: str) -> DataFrame:
    """``(hour, lines, tokens)``: what the hourly word count loses to late arrival, with a lateness of 24 hours."""
    state = work_dir(spark, "stream-late-report")
    jobs.run_to_end(jobs.start_late_word_report(table_stream(spark, folder, TEXT_LINES), state))
    return jobs.late_word_report_result(spark, state)


def streaming_top_articles(spark: SparkSession, folder: str) -> DataFrame:
    """``(user_count, payload, pos)``: the top-100 ranking with ties, republished per batch."""
    state = work_dir(spark, "stream-top-articles")
    jobs.run_to_end(jobs.start_top_articles(table_stream(spark, folder, ARTICLE_USER_LINES), state))
    return jobs.top_articles_result(spark, state)


def streaming_cost_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """``(source_file, byte_offset, account, cost)`` of the good lines; bad lines go to a quarantine table."""
    state = work_dir(spark, "stream-cost-ingest")
    jobs.run_to_end(jobs.start_cost_ingest(table_stream(spark, folder, COST_LINES), state))
    return jobs.cost_ingest_result(spark, state)


def streaming_account_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``(account, n, total)`` kept up to date from a stream of cost lines."""
    state = work_dir(spark, "stream-account-totals")
    jobs.run_to_end(jobs.start_account_totals(table_stream(spark, folder, COST_LINES), state))
    return jobs.account_totals_result(spark, state)


def streaming_kv_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """``(k, v, seq)``: the store after a stream of writes, newest version winning."""
    state = work_dir(spark, "stream-kv-upsert")
    store = table(spark, folder, KV_STORE)
    jobs.run_to_end(jobs.start_kv_upsert(table_stream(spark, folder, KV_UPDATES), state))
    return jobs.kv_upsert_result(spark, state, store)


def streaming_kv_get(spark: SparkSession, folder: str) -> DataFrame:
    """``(request_id, k, v)`` for a stream of lookups against the stored table."""
    state = work_dir(spark, "stream-kv-get")
    store = table(spark, folder, KV_STORE)
    jobs.run_to_end(jobs.start_kv_get(table_stream(spark, folder, KV_LOOKUPS), store, state))
    return jobs.kv_get_result(spark, state)


def incremental_text_load(spark: SparkSession, folder: str) -> DataFrame:
    """``(source_file, byte_offset, line, file_time)``: landed lines loaded once each, resumable."""
    state = work_dir(spark, "text-load")
    jobs.run_to_end(jobs.start_line_load(table_stream(spark, folder, TEXT_LINES), state))
    return jobs.line_load_result(spark, state)


# Lines landed before this instant form the initial totals of word_totals_merge.
MERGE_CUT = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def merge_word_totals(totals: DataFrame, lines: DataFrame) -> DataFrame:
    """``(word, n)``: saved totals with the counts of newly landed lines added; no counted line is read again."""
    return totals.unionByName(word_count(lines)).groupBy("word").agg(F.sum("n").alias("n"))


def word_totals_merge(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, n)``: totals saved from the lines before the cut, then saved again with the later lines merged in."""
    lines, output = table(spark, folder, TEXT_LINES), work_dir(spark, "word-totals")
    word_count(lines.where(F.col("file_time") < F.lit(MERGE_CUT))).write.parquet(f"{output}/before")
    merged = merge_word_totals(spark.read.parquet(f"{output}/before"), lines.where(F.col("file_time") >= F.lit(MERGE_CUT)))
    merged.write.parquet(f"{output}/merged")
    return spark.read.parquet(f"{output}/merged")


# DuckDB statement of the hourly counts when the whole table arrives in one batch:
# every hour that ended at least the lateness allowance (2 hours) before the latest
# file time is closed and written; later hours stay open.
WINDOWED_WORD_COUNT_ONE_BATCH_SQL = (
    "SELECT window_start, window_end, word, n FROM ("
    "SELECT date_trunc('hour', timezone('UTC', file_time)) AS window_start, "
    "date_trunc('hour', timezone('UTC', file_time)) + INTERVAL 1 HOUR AS window_end, word, count(*) AS n "
    f"FROM ({TOKENS_SQL}) GROUP BY ALL) "
    "WHERE window_end <= (SELECT max(timezone('UTC', file_time)) FROM text_lines) - INTERVAL 2 HOUR"
)

_ARRIVED = (
    "SELECT *, coalesce(list_filter(list_transform(string_split(source_file, '/')[:-2], "
    "lambda x: CASE WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(x AS DATE) END), lambda d: d IS NOT NULL)[1], "
    "CAST(timezone('UTC', file_time) AS DATE)) AS day FROM text_lines"
)

# The watermark of a day is the latest file time of all days before it, less 24 hours.
LATE_REPORT_SQL = (
    f"WITH arrived AS ({_ARRIVED}), marks AS (SELECT day, max(max(file_time)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) "
    "- INTERVAL 24 HOUR AS watermark FROM arrived GROUP BY day) "
    "SELECT date_trunc('hour', file_time) AS hour, count(*) AS lines, CAST(sum(CASE WHEN line IS NULL THEN 0 WHEN line = '' THEN 1 "
    "WHEN rtrim(line, ' ') = '' THEN 0 ELSE len(string_split(rtrim(line, ' '), ' ')) END) AS BIGINT) AS tokens "
    "FROM arrived JOIN marks USING (day) WHERE date_trunc('hour', file_time) + INTERVAL 1 HOUR <= watermark GROUP BY 1"
)
