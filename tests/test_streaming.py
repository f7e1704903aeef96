"""Streaming jobs over files landed here in several batches, with restarts (all rows made up)."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import assert_matches_sql, scale_dir
from linetally.operators import kv_put, word_count
from linetally.plans import streams, words
from linetally.sources import landed_files
from linetally.streaming import jobs
from linetally.streaming.tables import VersionedTable

UTC = dt.timezone.utc
LINE_SCHEMA = pa.schema([("source_file", pa.string()), ("byte_offset", pa.int64()), ("line", pa.string()), ("file_time", pa.timestamp("us", tz="UTC"))])
UPDATE_SCHEMA = pa.schema([("update_id", pa.int64()), ("k", pa.string()), ("v", pa.string()), ("seq", pa.int64()), ("updated_at", pa.timestamp("us", tz="UTC"))])
LOOKUP_SCHEMA = pa.schema([("request_id", pa.int64()), ("k", pa.string())])


LANDED = []


def land(folder, name, rows, schema):
    """Write one landed file; each file lands a second after the previous one, so streams take them in order."""
    os.makedirs(folder, exist_ok=True)
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, columns)}, schema=schema)
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    LANDED.append(path)
    stamp = 1_700_000_000 + len(LANDED)
    os.utime(path, (stamp, stamp))


def text_rows(start, lines, when):
    return [("/logs/a.txt", start + i, line, when) for i, line in enumerate(lines)]


BATCHES = [
    text_rows(0, ["a b a", "a  b", None, "", "   "], dt.datetime(2026, 10, 1, 10, tzinfo=UTC)),
    text_rows(100, [" a", "A a, a\tb", "zé"], dt.datetime(2026, 10, 2, 9, tzinfo=UTC)),
    text_rows(200, ["late b", "b"], dt.datetime(2026, 9, 28, 23, tzinfo=UTC)),
]


SPARK_SCHEMAS = {
    id(LINE_SCHEMA): "source_file string, byte_offset bigint, line string, file_time timestamp",
    id(UPDATE_SCHEMA): "update_id bigint, k string, v string, seq bigint, updated_at timestamp",
    id(LOOKUP_SCHEMA): "request_id bigint, k string",
}


def stream_of(spark, folder, glob, schema):
    return landed_files(spark, folder, glob, SPARK_SCHEMAS[id(schema)], max_files_per_trigger=1)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_word_count_survives_restart_and_matches_batch(spark, scratch):
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    land(landing, "text_lines-0.parquet", BATCHES[0], LINE_SCHEMA)
    land(landing, "text_lines-1.parquet", BATCHES[1], LINE_SCHEMA)
    jobs.run_to_end(jobs.start_word_count(stream_of(spark, landing, "text_lines-*.parquet", LINE_SCHEMA), state))
    land(landing, "text_lines-2.parquet", BATCHES[2], LINE_SCHEMA)
    jobs.run_to_end(jobs.start_word_count(stream_of(spark, landing, "text_lines-*.parquet", LINE_SCHEMA), state))
    jobs.run_to_end(jobs.start_word_count(stream_of(spark, landing, "text_lines-*.parquet", LINE_SCHEMA), state))
    everything = spark.read.parquet(landing)
    assert rows_of(jobs.word_count_result(spark, state)) == rows_of(word_count(everything))


def test_daily_counts_put_late_files_on_their_day(spark, scratch):
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    for i, rows in enumerate(BATCHES):
        land(landing, f"text_lines-{i}.parquet", rows, LINE_SCHEMA)
    jobs.run_to_end(jobs.start_daily_word_count(stream_of(spark, landing, "text_lines-*.parquet", LINE_SCHEMA), state))
    got = {(str(r.day), r.word): r.n for r in jobs.daily_word_count_result(spark, state).collect()}
    assert got[("2026-09-28", "b")] == 2
    assert got[("2026-10-01", "a")] == 3


def test_rerun_of_a_batch_rewrites_the_same_version(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "totals"), jobs.WORD_COUNT_SCHEMA)
    batch = spark.createDataFrame([r[:3] + (r[3],) for r in BATCHES[0]], "source_file string, byte_offset bigint, line string, file_time timestamp")

    def step(prior, b):
        fresh = word_count(b)
        return fresh if prior is None else prior.unionByName(fresh).groupBy("word").sum("n").withColumnRenamed("sum(n)", "n")

    table.apply_batch(0, step, batch)
    table.apply_batch(1, step, batch)
    first = rows_of(table.read())
    table.apply_batch(1, step, batch)
    assert rows_of(table.read()) == first
    assert table.versions() == [0, 1]
    table.apply_batch(2, step, batch)
    table.apply_batch(3, step, batch)
    assert table.versions() == [2, 3]


def test_kv_upsert_is_independent_of_arrival_order(spark, scratch):
    when = dt.datetime(2026, 11, 1, tzinfo=UTC)
    writes = [(1, "k1", "new", 2, when), (2, "k2", "stale", 3, when), (3, "k3", "x", 4, when), (4, "k3", "y", 4, when), (4, "k3", "y", 4, when)]
    store = spark.createDataFrame([("k1", "old", 1), ("k2", "keep", 5)], "k string, v string, seq bigint")
    results = []
    for label, order in (("forward", writes), ("backward", list(reversed(writes)))):
        landing, state = os.path.join(scratch, label), os.path.join(scratch, label + "-state")
        for i, row in enumerate(order):
            land(landing, f"kv_updates-{i}.parquet", [row], UPDATE_SCHEMA)
        jobs.run_to_end(jobs.start_kv_upsert(stream_of(spark, landing, "kv_updates-*.parquet", UPDATE_SCHEMA), state))
        results.append(rows_of(jobs.kv_upsert_result(spark, state, store)))
    updates = spark.createDataFrame([w[:4] for w in writes], "update_id bigint, k string, v string, seq bigint")
    assert results[0] == results[1] == rows_of(kv_put(store, updates))


def test_line_load_skips_redelivered_lines_across_restarts(spark, scratch):
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    land(landing, "text_lines-0.parquet", BATCHES[0], LINE_SCHEMA)
    jobs.run_to_end(jobs.start_line_load(stream_of(spark, landing, "text_lines-*.parquet", LINE_SCHEMA), state))
    land(landing, "text_lines-1.parquet", BATCHES[0] + BATCHES[1], LINE_SCHEMA)
    jobs.run_to_end(jobs.start_line_load(stream_of(spark, landing, "text_lines-*.parquet", LINE_SCHEMA), state))
    loaded = jobs.line_load_result(spark, state)
    keys = [(r.source_file, r.byte_offset) for r in loaded.collect()]
    assert len(keys) == len(set(keys)) == len(BATCHES[0]) + len(BATCHES[1])


def test_line_load_ignores_a_batch_left_half_written(spark, scratch):
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    land(landing, "text_lines-0.parquet", BATCHES[0], LINE_SCHEMA)
    jobs.run_to_end(jobs.start_line_load(stream_of(spark, landing, "text_lines-*.parquet", LINE_SCHEMA), state))
    # Made up for the test: the rows of a batch whose job stopped before it finished.
    land(os.path.join(state, "lines", "batch=1", "file_group=0"), "part-0.parquet", BATCHES[1], LINE_SCHEMA)
    assert jobs.line_load_result(spark, state).count() == len(BATCHES[0])


@pytest.mark.parametrize("job", ["costs", "totals", "articles", "lookups"])
def test_jobs_resume_after_a_stop(spark, scratch, job):
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    when = dt.datetime(2026, 10, 1, tzinfo=UTC)
    store = spark.createDataFrame([("a", "1", 1), ("b", "2", 1)], "k string, v string, seq bigint")
    start, result, parts, schema, expected = {
        "costs": (jobs.start_cost_ingest, lambda: jobs.cost_ingest_result(spark, state).select("account", "cost"), [["x\t1", "bad"], ["y\t2"]], LINE_SCHEMA, {("x", 1.0), ("y", 2.0)}),
        "totals": (jobs.start_account_totals, lambda: jobs.account_totals_result(spark, state).select("account", "total"), [["x\t1", "y\t5"], ["x\t2"]], LINE_SCHEMA, {("x", 3.0), ("y", 5.0)}),
        "articles": (lambda s, at: jobs.start_top_articles(s, at, n=2), lambda: jobs.top_articles_result(spark, state).select("user_count", "pos"), [["a\tu", "b\tu\tv"], ["c\tu\tv\tw"]], LINE_SCHEMA, {(3, 1), (2, 2)}),
        "lookups": (lambda s, at: jobs.start_kv_get(s, store, at), lambda: jobs.kv_get_result(spark, state).select("request_id", "v"), [[(1, "a")], [(2, "b"), (3, "c")]], LOOKUP_SCHEMA, {(1, "1"), (2, "2"), (3, None)}),
    }[job]
    for i, part in enumerate(parts):
        rows = part if job == "lookups" else text_rows(10 * i, part, when)
        land(landing, f"part-{i}.parquet", rows, schema)
        jobs.run_to_end(start(stream_of(spark, landing, "part-*.parquet", schema), state))
    found = [tuple(r) for r in result().collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_windowed_counts_drop_rows_behind_the_watermark(spark, scratch):
    # Spark drops a row older than the watermark in force at the start of the previous
    # batch, so the late row lands two batches after the watermark moved past its hour.
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    base = dt.datetime(2026, 10, 1, 10, tzinfo=UTC)
    land(landing, "text_lines-0.parquet", text_rows(0, ["x", "x y"], base), LINE_SCHEMA)
    land(landing, "text_lines-1.parquet", text_rows(10, ["z"], base + dt.timedelta(hours=5)), LINE_SCHEMA)
    land(landing, "text_lines-2.parquet", text_rows(20, ["v"], base + dt.timedelta(hours=4)), LINE_SCHEMA)
    land(landing, "text_lines-3.parquet", text_rows(30, ["x"], base - dt.timedelta(hours=1)), LINE_SCHEMA)
    land(landing, "text_lines-4.parquet", text_rows(40, ["w"], base + dt.timedelta(hours=9)), LINE_SCHEMA)
    jobs.run_to_end(jobs.start_windowed_word_count(stream_of(spark, landing, "text_lines-*.parquet", LINE_SCHEMA), state))
    got = {(r.window_start.hour, r.word): r.n for r in jobs.windowed_word_count_result(spark, state).collect()}
    assert got[(10, "x")] == 2 and got[(10, "y")] == 1 and got[(15, "z")] == 1 and got[(14, "v")] == 1
    assert (9, "x") not in got
    assert (19, "w") not in got


def test_totals_cost_what_a_batch_changes(spark, scratch):
    """A batch writes only the words it counted, with their totals over all batches so far."""
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    when = dt.datetime(2026, 10, 1, tzinfo=UTC)
    for i, line in enumerate(["a b", "a", "c"]):
        land(landing, f"text_lines-{i}.parquet", text_rows(10 * i, [line], when), LINE_SCHEMA)
    jobs.run_to_end(jobs.start_word_count(stream_of(spark, landing, "text_lines-*.parquet", LINE_SCHEMA), state))
    written = [rows_of(spark.read.parquet(f"{state}/totals/batch={i}")) for i in range(3)]
    assert written == [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)]]
    assert rows_of(jobs.word_count_result(spark, state)) == [("a", 2), ("b", 1), ("c", 1)]


def test_late_report_counts_each_row_once_across_restarts(spark, scratch):
    """One file per arrival day; the second and third day bring lines of hours that are long over."""
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    noon = dt.datetime(2026, 10, 5, 12, 30, tzinfo=UTC)
    hours = lambda n: noon - dt.timedelta(hours=n)
    days = [
        [("/in/2026-10-05/a", 0, "on time", noon), ("/in/2026-10-05/a", 9, "old but first", hours(90))],
        [("/in/2026-10-06/b", 0, "late  one", hours(25)), ("/in/2026-10-06/b", 9, "just in time", hours(24)), ("/in/2026-10-06/b", 9, "next", hours(-24))],
        [("/in/2026-99-99/2026-10-07/c", 0, None, hours(25)), ("/in/2026-10-07/c", 1, "   ", hours(25)), ("/in/2026-10-07/c", 5, "", hours(24))],
    ]
    for i, rows in enumerate(days):
        land(landing, f"text_lines-{i}.parquet", rows, LINE_SCHEMA)
        for _ in range(2):
            jobs.run_to_end(jobs.start_late_word_report(stream_of(spark, landing, "text_lines-*.parquet", LINE_SCHEMA), state))
    found = {r.hour.astimezone(UTC): (r.lines, r.tokens) for r in jobs.late_word_report_result(spark, state).collect()}
    assert found == {hours(25).replace(minute=0): (3, 3), hours(24).replace(minute=0): (1, 1)}


@pytest.mark.parametrize("name, sql", [("streaming_word_count", words.WORD_COUNT_SQL), ("incremental_text_load", words.DISTINCT_LINES_SQL)])
def test_streams_read_a_table_stored_as_a_folder(spark, scratch, name, sql):
    parts = spark.read.parquet(os.path.join(scale_dir("sf0.001"), "text_lines.parquet")).repartition(3)
    parts.write.parquet(os.path.join(scratch, "text_lines.parquet"))
    assert_matches_sql(getattr(streams, name)(spark, scratch), scale_dir("sf0.001"), sql)
