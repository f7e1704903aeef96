"""Audience lists: ``article_id<TAB>user<TAB>user...`` lines.

The central job ranks audience lines by their number of user fields and writes
the ``n`` largest -- keeping every line tied with the last of them -- as
``count<TAB>payload`` lines, largest first, where the payload is the line with
tabs turned into commas. Lines of one article stay separate rows; the count is
the number of fields minus one, so repeated users and inner empty fields count.

The other plans read the same lines as a graph of articles and users: distinct
audiences per article, the inverted index per user, top users, connected
components of articles that share users, and sketch estimates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions import utc_day
from linetally.operators import (
    approx_distinct,
    approx_distinct_by,
    article_user_pairs as explode_pairs,
    article_users,
    connected_components,
    distinct_lines,
    greedy_cover,
    list_size,
    recommend_by_walks,
    scan_id_lists,
    similar_sets,
    sort_by_metric_desc,
    top_n_with_ties,
    with_number,
    with_position,
)
from linetally.operators.lines import LINE_ID
from linetally.operators.ordering import number_sorted
from linetally.operators.records import audience_columns, with_members
from linetally.plans.common import ARTICLE_USER_LINES, AUDIENCE_FIELDS_SQL, table
from linetally.session import materialize, work_dir
from linetally.sinks import check_output_path, read_text_lines, sink_overwrite, tab_line
from linetally.sources import scan_text_lines

TOP_ARTICLES_N = 100
LARGE_TOP_ARTICLES_N = 10_000
PREFIX_TOP_N = 10
TOP_USERS_N = 100
REACH_PLAN_N = 100
RECOMMENDATIONS_N = 10

# ---------------------------------------------------------------------------
# DataFrame-level jobs


def ranked_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``(user_count, payload, *keep)`` of every audience line."""
    cols = audience_columns("line")
    return lines.select(cols["user_count"].alias("user_count"), cols["payload"].alias("payload"), *keep)


def top_ranked(rows: DataFrame, n: int = TOP_ARTICLES_N) -> DataFrame:
    """``(user_count, payload, pos)``: rows with fewer than ``n`` rows of strictly larger user_count.

    pos orders by user_count descending, then payload by its UTF-8 bytes.
    """
    kept = top_n_with_ties(rows.select("user_count", "payload"), "user_count", n)
    return with_position(kept.select("user_count", "payload"), [F.col("user_count").desc(), F.col("payload").asc()])


def top_articles(lines: DataFrame, n: int = TOP_ARTICLES_N) -> DataFrame:
    """``(user_count, payload, pos)``: audience lines with fewer than ``n`` lines strictly larger, largest first."""
    return top_ranked(ranked_lines(lines), n)


def write_top_articles(lines: DataFrame, output: str, n: int = TOP_ARTICLES_N) -> DataFrame:
    """Write the top lines as ``user_count<TAB>payload`` text in rank order; returns them with positions."""
    check_output_path(lines, output)
    top = top_articles(lines, n)
    sink_overwrite(top.select(tab_line("user_count", "payload").alias("line")), output)
    return top


def top_articles_files(spark: SparkSession, input_path: str, output_path: str, n: int = TOP_ARTICLES_N) -> DataFrame:
    """The file-to-file job: audience text files in, ranked ``count<TAB>payload`` text out."""
    return write_top_articles(scan_text_lines(spark, input_path), output_path, n)


def user_line_counts(lines: DataFrame) -> DataFrame:
    """``(user_id, lines, articles)``: rows listing each user (once per row) and its distinct articles."""
    per_row = with_members(lines).select(
        "article_id", F.array_distinct(F.filter("members", lambda u: u != F.lit(""))).alias("_users")
    )
    exploded = per_row.select("article_id", F.explode("_users").alias("user_id"))
    return exploded.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("article_id").alias("articles"),
    )


def similar_audience_pairs(lines: DataFrame) -> DataFrame:
    """``(article_a, article_b, shared, users)``: articles whose audiences have at least half of their users in common.

    An article's audience is the set of its users over all its lines.
    """
    pairs = similar_sets(article_users(lines), "article_id", "user_id", part=1, whole=2)
    return pairs.toDF("article_a", "article_b", "shared", "users")


def similar_audiences_files(spark: SparkSession, path: str) -> DataFrame:
    """``(article_a, article_b, shared, users)`` of text files of ``article<TAB>user<TAB>...`` lines."""
    return similar_audience_pairs(scan_text_lines(spark, path))


def audience_changes(lines: DataFrame) -> DataFrame:
    """``(article_id, source_file, byte_offset, joined, gone, stayed)``: each export of an article against the one before it.

    Every line is an export of its article. Exports are numbered in order of file
    time, file and offset. A user listed in export ``n`` is noted there and, as known
    before, in export ``n + 1``; counting both notes per user tells who joined, left
    and stayed, without ever holding an audience in one row.
    """
    export = ["source_file", "byte_offset"]
    exports = distinct_lines(lines).select(*export, "file_time", audience_columns()["article_id"].alias("article_id")).where(F.col("article_id").isNotNull())
    numbered = materialize(with_number(exports, ["article_id"], ["file_time", *export]).drop("file_time"))
    listed = article_users(lines, keep=tuple(export)).distinct().join(numbered, ["article_id", *export])
    notes = F.explode(F.array(F.struct(F.col("number"), F.lit(True).alias("here")), F.struct((F.col("number") + 1).alias("number"), F.lit(False).alias("here"))))
    per_user = listed.select("article_id", "user_id", notes.alias("note")).groupBy("article_id", "user_id", "note.number").agg(
        F.max("note.here").alias("here"), F.min("note.here").alias("only_here")
    )
    per_export = per_user.groupBy("article_id", "number").agg(
        F.count_if("only_here").alias("joined"), F.count_if(~F.col("here")).alias("gone"), F.count_if(F.col("here") & ~F.col("only_here")).alias("stayed")
    )
    later = numbered.where(F.col("number") > 1).join(per_export, ["article_id", "number"], "left")
    return later.select("article_id", *export, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("joined", "gone", "stayed")])


def weekly_cohorts(lines: DataFrame) -> DataFrame:
    """``(cohort, weeks_after, users, cohort_users)``: users by the week they first appear in, and how many appear again later.

    Weeks begin on Monday in UTC and are named by that day. A user's weeks are
    few, so they fit in one row.
    """
    active = article_users(lines, keep=("file_time",)).select("user_id", F.trunc(utc_day("file_time"), "week").alias("week"))
    users = active.groupBy("user_id").agg(F.collect_set("week").alias("weeks")).select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week"))
    counts = users.groupBy("cohort", "week").agg(F.count("*").alias("users"))
    after = F.floor(F.date_diff("week", "cohort") / 7)
    # One row per pair of weeks.
    return counts.select("cohort", after.alias("weeks_after"), "users", F.max(F.when(F.col("week") == F.col("cohort"), F.col("users"))).over(Window.partitionBy("cohort")).alias("cohort_users"))


# ---------------------------------------------------------------------------
# Queries over a folder of tables


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, ARTICLE_USER_LINES)


def parse_article_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(source_file, byte_offset, article_id, members, line)`` for every audience line."""
    return scan_id_lists(_lines(spark, folder))


def article_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(source_file, byte_offset, article_id, user_count, payload)`` for every line, no cut-off."""
    return list_size(_lines(spark, folder))


def article_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """``(user_count, payload, pos)`` for every line, largest first, ties by payload bytes."""
    rows = ranked_lines(_lines(spark, folder), keep=LINE_ID)
    return with_position(rows, [F.col("user_count").desc(), F.col("payload").asc()], tie=LINE_ID)


def top_articles_job(spark: SparkSession, folder: str, n: int = TOP_ARTICLES_N) -> DataFrame:
    """The top ``n`` lines with ties, written as ``count<TAB>payload`` text and returned with positions."""
    return write_top_articles(_lines(spark, folder), work_dir(spark, "top-articles"), n)


def top_articles_large_n(spark: SparkSession, folder: str) -> DataFrame:
    """The top-articles job with a cut-off of 10,000 lines."""
    return write_top_articles(_lines(spark, folder), work_dir(spark, "top-articles-large"), LARGE_TOP_ARTICLES_N)


def top_articles_per_prefix(spark: SparkSession, folder: str, n: int = PREFIX_TOP_N) -> DataFrame:
    """``(prefix, user_count, payload, rank)``: the top ``n`` lines with ties within each article-id prefix."""
    counted = list_size(_lines(spark, folder), keep=()).where(F.col("article_id").isNotNull())
    prefixed = counted.select(
        F.substring_index("article_id", "_", 1).alias("prefix"),
        "user_count",
        "payload",
    )
    return top_n_with_ties(prefixed, "user_count", n, by=("prefix",)).select("prefix", "user_count", "payload", "rank")


def article_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """``(article_id, lines, users)``: lines per article id and distinct users over all its lines.

    One pass: each line yields a null marker (counted as a line) and its
    non-empty user fields (counted distinct; the distinct count skips nulls).
    """
    per_line = with_members(_lines(spark, folder)).where(F.col("article_id").isNotNull())
    users = F.filter("members", lambda u: u != F.lit(""))
    marked = per_line.select("article_id", F.explode(F.concat(F.array(F.lit(None).cast("string")), users)).alias("user_id"))
    return marked.groupBy("article_id").agg(
        F.count(F.when(F.col("user_id").isNull(), F.lit(1))).alias("lines"),
        F.count_distinct("user_id").alias("users"),
    )


def user_article_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(user_id, lines, articles)``: how many lines and distinct articles list each user."""
    return user_line_counts(_lines(spark, folder))


def top_users_with_ties(spark: SparkSession, folder: str, n: int = TOP_USERS_N) -> DataFrame:
    """``(user_id, lines, rank)``: the ``n`` users on the most lines, ties at the cut-off kept."""
    counts = materialize(user_line_counts(_lines(spark, folder)).select("user_id", "lines"))
    return top_n_with_ties(counts, "lines", n).select("user_id", "lines", "rank")


def user_articles_index(spark: SparkSession, folder: str) -> DataFrame:
    """``(user_id, articles)``: each user's distinct article ids in ascending byte order."""
    pairs = article_users(_lines(spark, folder)).select("user_id", "article_id").distinct()
    return pairs.groupBy("user_id").agg(F.sort_array(F.collect_list("article_id")).alias("articles"))


def article_user_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """``(source_file, byte_offset, article_id, member_pos, user_id)``: one row per user field."""
    return explode_pairs(_lines(spark, folder))


def article_user_components(spark: SparkSession, folder: str) -> DataFrame:
    """``(article_id, component)``: the smallest article id of the articles linked through shared users."""
    lines = _lines(spark, folder)
    articles = list_size(lines, keep=()).select("article_id")
    return connected_components(article_users(lines), "article_id", "user_id", items=articles)


def approx_distinct_users_per_article(spark: SparkSession, folder: str) -> DataFrame:
    """``(article_id, users)``: an estimate of each article's distinct users (0 when it has none)."""
    per_line = with_members(_lines(spark, folder)).where(F.col("article_id").isNotNull())
    users = per_line.select("article_id", F.explode_outer(F.filter("members", lambda u: u != F.lit(""))).alias("user_id"))
    return approx_distinct_by(users, "article_id", "user_id", "users")


def approx_distinct_users_total(spark: SparkSession, folder: str) -> DataFrame:
    """One row: an estimate of the number of distinct user ids over all lines."""
    return approx_distinct(article_users(_lines(spark, folder)), "user_id", "users")


def similar_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """``(article_a, article_b, shared, users)`` for every pair of articles with largely the same users."""
    return similar_audience_pairs(_lines(spark, folder))


def article_audience_changes(spark: SparkSession, folder: str) -> DataFrame:
    """``(article_id, source_file, byte_offset, joined, gone, stayed)`` for every export but each article's first."""
    return audience_changes(_lines(spark, folder))


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """``(cohort, weeks_after, users, cohort_users)`` for each week users first appear in and each later week."""
    return weekly_cohorts(_lines(spark, folder))


def article_reach_plan(spark: SparkSession, folder: str, n: int = REACH_PLAN_N) -> DataFrame:
    """``(step, article_id, added, reached)``: the ``n`` articles that reach the most users together, best first.

    Each article adds the most users that no earlier one reached; ties go to the smallest id.
    """
    return greedy_cover(article_users(_lines(spark, folder)), "article_id", "user_id", n)


def article_recommendations(spark: SparkSession, folder: str, n: int = RECOMMENDATIONS_N) -> DataFrame:
    """``(user_id, rank, article_id, visits)``: up to ``n`` articles for each user whose audiences it is not in yet.

    They are the articles most often found among users who share an article with it.
    """
    return recommend_by_walks(article_users(_lines(spark, folder)), "article_id", "user_id", n)


# Rows landed from this instant on make up the second export of payload_export_overwrite.
SECOND_EXPORT_FROM = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def write_payloads(lines: DataFrame, output: str) -> None:
    """Write the comma payload of every line into ``output``, replacing its contents."""
    cols = audience_columns("line")
    sink_overwrite(lines.select(cols["payload"].alias("line")), output)


def payload_export_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Export all payloads, then re-export only the recent ones to the same folder; read the folder back."""
    lines = _lines(spark, folder)
    output = work_dir(spark, "payload-export")
    write_payloads(lines, output)
    write_payloads(lines.where(F.col("file_time") >= F.lit(SECOND_EXPORT_FROM)), output)
    return read_text_lines(spark, output).select(F.col("line").alias("payload"))


def load_audience_lists(spark: SparkSession, path: str) -> DataFrame:
    """``(article_id, members, line)`` from text files of ``article<TAB>user<TAB>...`` lines."""
    return scan_id_lists(scan_text_lines(spark, path), keep=())


def scan_id_lists_query(spark: SparkSession, folder: str) -> DataFrame:
    """``(article_id, member)``: the ragged lines loaded and flattened, one row per member."""
    parsed = scan_id_lists(_lines(spark, folder), keep=())
    return parsed.select("article_id", F.explode("members").alias("member"))


def list_size_query(spark: SparkSession, folder: str) -> DataFrame:
    """``(article_id, user_count)`` per line."""
    return list_size(_lines(spark, folder), keep=()).select("article_id", "user_count")


def redelimit_query(spark: SparkSession, folder: str) -> DataFrame:
    """``(payload)``: every line with tabs turned into commas."""
    return list_size(_lines(spark, folder), keep=()).select("payload")


def top_n_with_ties_query(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """``(article_id, user_count, rank)``: the ``n`` lines with most user fields, ties kept."""
    counted = list_size(_lines(spark, folder), keep=()).select("article_id", "user_count")
    return top_n_with_ties(counted, "user_count", n).select("article_id", "user_count", "rank")


def sort_by_metric_desc_query(spark: SparkSession, folder: str) -> DataFrame:
    """``(user_count, payload, pos)``: lines ordered by user count, largest first."""
    return number_sorted(sort_by_metric_desc(ranked_lines(_lines(spark, folder)), "user_count", "payload"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results

_SIZED = (
    f"SELECT source_file, byte_offset, line, file_time, f, f[1] AS article_id, "
    f"CASE WHEN len(f) = 0 THEN []::VARCHAR[] ELSE f[2:] END AS members, "
    f"CAST(greatest(len(f) - 1, 0) AS BIGINT) AS user_count, replace(line, chr(9), ',') AS payload "
    f"FROM ({AUDIENCE_FIELDS_SQL})"
)
_USERS = f"SELECT article_id, unnest(members) AS user_id FROM ({_SIZED}) WHERE len(f) > 0"
_NONEMPTY_USERS = f"SELECT * FROM ({_USERS}) WHERE user_id <> ''"

PARSE_ARTICLE_LINES_SQL = f"SELECT source_file, byte_offset, article_id, members, line FROM ({_SIZED})"

ARTICLE_USER_COUNTS_SQL = f"SELECT source_file, byte_offset, article_id, user_count, payload FROM ({_SIZED})"

ARTICLE_RANKING_SQL = (
    f"SELECT user_count, payload, row_number() OVER (ORDER BY user_count DESC, payload) AS pos FROM ({_SIZED})"
)

TOP_ARTICLES_JOB_SQL = (
    f"SELECT user_count, payload, row_number() OVER (ORDER BY user_count DESC, payload) AS pos FROM ({_SIZED}) "
    f"QUALIFY rank() OVER (ORDER BY user_count DESC) <= {TOP_ARTICLES_N}"
)

TOP_ARTICLES_LARGE_N_SQL = TOP_ARTICLES_JOB_SQL.replace(f"<= {TOP_ARTICLES_N}", f"<= {LARGE_TOP_ARTICLES_N}")

TOP_ARTICLES_PER_PREFIX_SQL = (
    "SELECT prefix, user_count, payload, rank() OVER (PARTITION BY prefix ORDER BY user_count DESC) AS rank FROM "
    f"(SELECT split_part(article_id, '_', 1) AS prefix, user_count, payload FROM ({_SIZED}) WHERE len(f) > 0) "
    f"QUALIFY rank <= {PREFIX_TOP_N}"
)

ARTICLE_DISTINCT_USERS_SQL = (
    "SELECT a.article_id, a.lines, coalesce(u.users, 0) AS users FROM "
    f"(SELECT article_id, count(*) AS lines FROM ({_SIZED}) WHERE len(f) > 0 GROUP BY 1) a LEFT JOIN "
    f"(SELECT article_id, count(DISTINCT user_id) AS users FROM ({_NONEMPTY_USERS}) GROUP BY 1) u USING (article_id)"
)

USER_ARTICLE_COUNTS_SQL = (
    "SELECT user_id, count(*) AS lines, count(DISTINCT article_id) AS articles FROM "
    f"(SELECT article_id, unnest(list_distinct(list_filter(members, lambda x: x <> ''))) AS user_id FROM ({_SIZED})) "
    "GROUP BY user_id"
)

TOP_USERS_WITH_TIES_SQL = (
    f"SELECT user_id, lines, rank() OVER (ORDER BY lines DESC) AS rank FROM ({USER_ARTICLE_COUNTS_SQL}) "
    f"QUALIFY rank <= {TOP_USERS_N}"
)

USER_ARTICLES_INDEX_SQL = (
    f"SELECT user_id, list_sort(list(DISTINCT article_id)) AS articles FROM ({_NONEMPTY_USERS}) GROUP BY user_id"
)

ARTICLE_USER_PAIRS_SQL = (
    "SELECT source_file, byte_offset, article_id, CAST(generate_subscripts(members, 1) AS BIGINT) AS member_pos, "
    f"unnest(members) AS user_id FROM ({_SIZED})"
)

PAYLOAD_EXPORT_OVERWRITE_SQL = (
    "SELECT replace(line, chr(9), ',') AS payload FROM article_user_lines "
    "WHERE file_time >= TIMESTAMPTZ '2026-12-01 00:00:00+00'"
)

SCAN_ID_LISTS_SQL = f"SELECT article_id, unnest(members) AS member FROM ({_SIZED})"

LIST_SIZE_SQL = f"SELECT article_id, user_count FROM ({_SIZED})"

REDELIMIT_SQL = f"SELECT payload FROM ({_SIZED})"

TOP_N_WITH_TIES_SQL = (
    f"SELECT article_id, user_count, rank() OVER (ORDER BY user_count DESC) AS rank FROM ({_SIZED}) QUALIFY rank <= 10"
)

SORT_BY_METRIC_DESC_SQL = ARTICLE_RANKING_SQL

_AUDIENCES = f"SELECT DISTINCT article_id, user_id FROM ({_NONEMPTY_USERS})"

SIMILAR_AUDIENCES_SQL = (
    f"WITH m AS MATERIALIZED ({_AUDIENCES}), s AS (SELECT article_id, count(*) AS size FROM m GROUP BY 1) "
    "SELECT article_a, article_b, shared, a.size + b.size - shared AS users FROM "
    "(SELECT x.article_id AS article_a, y.article_id AS article_b, count(*) AS shared FROM m x JOIN m y "
    "ON x.user_id = y.user_id AND x.article_id < y.article_id GROUP BY ALL) "
    "JOIN s a ON a.article_id = article_a JOIN s b ON b.article_id = article_b WHERE 2 * shared >= a.size + b.size - shared"
)

_EXPORTS = (
    "SELECT article_id, source_file, byte_offset, list_distinct(list_filter(members, lambda x: x <> '')) AS users, "
    "lag(users) OVER w AS earlier, row_number() OVER w AS number "
    f"FROM (SELECT DISTINCT ON (source_file, byte_offset) * FROM ({_SIZED})) WHERE len(f) > 0 "
    "WINDOW w AS (PARTITION BY article_id ORDER BY file_time, source_file, byte_offset)"
)

ARTICLE_AUDIENCE_CHANGES_SQL = (
    "SELECT article_id, source_file, byte_offset, len(users) - stayed AS joined, len(earlier) - stayed AS gone, stayed FROM "
    f"(SELECT *, len(list_intersect(users, earlier)) AS stayed FROM ({_EXPORTS}) WHERE number > 1)"
)

USER_RETENTION_SQL = (
    "WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', file_time)) AS DATE) AS week FROM "
    f"(SELECT file_time, unnest(members) AS user_id FROM ({_SIZED})) WHERE user_id <> ''), "
    "first AS (SELECT user_id, min(week) AS cohort FROM active GROUP BY 1) "
    "SELECT cohort, (week - cohort) // 7 AS weeks_after, count(*) AS users, "
    "max(count(*)) OVER (PARTITION BY cohort) AS cohort_users FROM active JOIN first USING (user_id) GROUP BY cohort, week"
)
