"""Account cost records: ``account<TAB>cost[<TAB>note]`` lines.

The central job is the secondary sort: parse every line, fail the whole job on
a bad one, and write every record ordered by account bytes and then by cost as
``account<TAB>cost`` text. Its lenient twin sets bad lines aside in a
quarantine table with a reason instead of failing.

The sort is a global ``orderBy``: range partitioning splits even an account
that holds a tenth of all rows across several tasks, and part files come out in
global order. Per-account statistics are aggregations with map-side combining;
the clustered writer hashes each account into one of a fixed number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import utc_day
from linetally.operators import (
    approx_quantiles_by,
    bad_cost_lines,
    count_and_total,
    distinct_lines,
    exact_quantiles,
    expand_counts,
    group_sorted_values,
    scan_key_amounts,
    strict_costs,
    sum_by_key,
    top_n_with_ties,
    valid_costs,
    value_summary,
    with_position,
    with_running,
)
from linetally.plans.common import COST_LINES, COST_RECORDS_SQL, table
from linetally.session import materialize, work_dir
from linetally.operators.lines import LINE_ID
from linetally.operators.ordering import number_sorted, spread_ties
from linetally.operators.records import parse_cost_lines as costs_or_reason
from linetally.sinks import check_output_path, read_text_lines, sink_key_clustered, sink_overwrite, tab_line
from linetally.sources import scan_text_lines

LOWEST_COSTS_K = 3
TOP_ACCOUNTS_N = 100
CLUSTER_FILES = 8

# ---------------------------------------------------------------------------
# DataFrame-level jobs


def secondary_sort(records: DataFrame) -> DataFrame:
    """``(account, cost, pos)``: every record by account bytes, then cost (NaN last, -0.0 equal to 0.0)."""
    tie = [c for c in ("source_file", "byte_offset") if c in records.columns]
    return with_position(records.select("account", "cost", *tie), [F.col("account").asc(), F.col("cost").asc()], tie=tie)


def write_sorted_costs(records: DataFrame, output: str) -> DataFrame:
    """Write ``account<TAB>cost`` lines in sorted order, replacing ``output``; returns the sorted rows."""
    check_output_path(records, output)
    ordered = secondary_sort(records)
    sink_overwrite(ordered.select(tab_line("account", "cost").alias("line")), output)
    return ordered


def sort_cost_lines(lines: DataFrame, output: str) -> DataFrame:
    """The strict secondary sort: any bad line fails the job and no part file is committed."""
    return write_sorted_costs(strict_costs(lines), output)


def secondary_sort_files(spark: SparkSession, input_path: str, output_path: str) -> None:
    """The file-to-file job: cost text files in, ``account<TAB>cost`` text out, ordered by account, then cost.

    Records are range-sorted and written straight from the sort, so even an
    account holding a large share of the rows is split over several tasks; a
    bad line fails the job before any part file is committed.
    """
    lines = scan_text_lines(spark, input_path)
    check_output_path(lines, output_path)
    ordered = strict_costs(lines.withColumn("byte_offset", F.monotonically_increasing_id())).orderBy(
        *spread_ties([F.col("account").asc(), F.col("cost").asc()], ["source_file", "byte_offset"])
    )
    sink_overwrite(ordered.select(tab_line("account", "cost").alias("line")), output_path)


def load_costs(spark: SparkSession, path: str) -> DataFrame:
    """``(account, cost)`` from text files of ``account<TAB>cost`` lines; a bad line fails the query."""
    return scan_key_amounts(scan_text_lines(spark, path))


def sort_with_quarantine(lines: DataFrame, output: str, quarantine: str) -> DataFrame:
    """Write bad lines with their reason to the ``quarantine`` table and good records sorted to ``output``.

    Good and bad lines go through one sort, bad ones last, so every line is parsed for one job only.
    """
    check_output_path(lines, output)
    check_output_path(lines, quarantine)
    is_bad = F.col("reason").isNotNull()
    bad = F.when(is_bad, F.struct(*LINE_ID, "line", "reason")).alias("bad")
    ordered = costs_or_reason(lines).orderBy(is_bad, *spread_ties(["account", "cost"], LINE_ID)).select("account", "cost", bad)
    placed = number_sorted(ordered)
    placed.where("bad IS NOT NULL").select("bad.*").write.mode("overwrite").parquet(quarantine)
    records = placed.where("bad IS NULL").select("account", "cost", "pos")
    sink_overwrite(records.select(tab_line("account", "cost").alias("line")), output)
    return records


def lowest_costs(records: DataFrame, k: int = LOWEST_COSTS_K) -> DataFrame:
    """``(account, cost, rank)``: each record whose cost has fewer than ``k`` lower costs in its account.

    Records are first collapsed to one weighted row per distinct (account,
    cost) -- keeping -0.0 apart from 0.0 so each record keeps its own value --
    and expanded back to one row per record only for the few that qualify.
    """
    distinct_costs = materialize(
        records.groupBy("account", F.col("cost").cast("string").alias("_repr")).agg(
            F.min("cost").alias("cost"), F.count(F.lit(1)).alias("_w")
        )
    )
    ranked = top_n_with_ties(distinct_costs, "cost", k, by=("account",), descending=False, weight="_w")
    return expand_counts(ranked.select("account", "cost", "rank", "_w"), "_w")


def top_accounts_by_total(records: DataFrame, n: int = TOP_ACCOUNTS_N) -> DataFrame:
    """``(account, total, rank)``: accounts with fewer than ``n`` accounts of strictly larger total; NaN totals excluded."""
    totals = materialize(records.groupBy("account").agg(F.sum("cost").alias("total")).where(~F.isnan("total")))
    return top_n_with_ties(totals, "total", n).select("account", "total", "rank")


def account_statement(records: DataFrame) -> DataFrame:
    """``records`` with ``entry``, each record's place in its account, and ``total``, the account's sum up to and including it.

    An account's records are taken in order of file time, file and offset.
    """
    order = ["file_time", "source_file", "byte_offset"]
    return with_running(records, ["account"], order, including={"entry": (F.sum, F.lit(1)), "total": (F.sum, "cost")})


def cost_quantiles(records: DataFrame) -> DataFrame:
    """``(account, n, p50, p90, p99)``: exact percentiles, each one of the account's own costs."""
    return exact_quantiles(records, "account", "cost", {"p50": 50, "p90": 90, "p99": 99})


def outlying_costs(records: DataFrame, spread: float = 1.5) -> DataFrame:
    """``records`` outside their account's usual range, with the range's ends ``low`` and ``high``.

    The range reaches ``spread`` times the distance of the account's quartiles
    beyond them. Infinite costs lie outside any range but have no part in it;
    NaN is left out, and so are accounts without finite costs.
    """
    numbers = materialize(records.where(~F.isnan("cost")))
    quartiles = exact_quantiles(numbers.where(F.abs("cost") < float("inf")), "account", "cost", {"q1": 25, "q3": 75})
    reach = F.lit(spread) * (F.col("q3") - F.col("q1"))
    usual = materialize(quartiles.select("account", (F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high")))
    return numbers.join(usual, "account").where((F.col("cost") < F.col("low")) | (F.col("cost") > F.col("high"))).select(*records.columns, "low", "high")


def clustered_file_census(spark: SparkSession, path: str) -> DataFrame:
    """``(account, n, n_files)`` over written ``account<TAB>cost`` files: records and files per account."""
    lines = read_text_lines(spark, path)
    account = F.substring_index("line", "\t", 1)
    return lines.groupBy(account.alias("account")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("file").alias("n_files")
    )


# ---------------------------------------------------------------------------
# Queries over a folder of tables


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, COST_LINES)


def _records(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return valid_costs(_lines(spark, folder), keep=keep)


def parse_cost_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(source_file, byte_offset, account, cost)``; the query fails on the first bad line, even for a count."""
    return strict_costs(_lines(spark, folder))


def cost_lines_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """``(source_file, byte_offset, line, reason)`` for lines that are not records, saved as a quarantine table."""
    path = work_dir(spark, "cost-quarantine")
    bad_cost_lines(_lines(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sorted_costs_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """``(account, cost, pos)`` of the good records; bad lines go to a quarantine table."""
    base = work_dir(spark, "sorted-costs")
    return sort_with_quarantine(_lines(spark, folder), f"{base}/sorted", f"{base}/quarantine")


def secondary_sort_job(spark: SparkSession, folder: str) -> DataFrame:
    """``(account, cost, pos)`` of every record, written as sorted text; fails when any line is bad."""
    return sort_cost_lines(_lines(spark, folder), work_dir(spark, "secondary-sort"))


def account_cost_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``(account, n, total)`` over the valid records."""
    return count_and_total(_records(spark, folder), "account", "cost")


def account_sorted_costs(spark: SparkSession, folder: str) -> DataFrame:
    """``(account, costs)``: each account's costs ascending, duplicates kept, NaN last."""
    return group_sorted_values(_records(spark, folder), "account", "cost", "costs")


def account_cost_summary(spark: SparkSession, folder: str) -> DataFrame:
    """``(account, n, min_cost, max_cost, total, mean)``."""
    return value_summary(_records(spark, folder), "account", "cost")


def account_cost_median(spark: SparkSession, folder: str) -> DataFrame:
    """``(account, n, median)``: the lower median, the cost at position floor((n + 1) / 2)."""
    return exact_quantiles(_records(spark, folder), "account", "cost", {"median": 50})


def lowest_costs_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """``(account, cost, rank)``: the three lowest-cost records of each account, ties kept."""
    return lowest_costs(_records(spark, folder))


def top_accounts_by_total_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """``(account, total, rank)``: the 100 accounts with the largest totals, ties kept."""
    return top_accounts_by_total(_records(spark, folder))


def daily_account_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``(day, account, n, total)`` per UTC day of file time."""
    records = _records(spark, folder, keep=("file_time",)).select(utc_day("file_time").alias("day"), "account", "cost")
    return count_and_total(records, "account", "cost", by=("day",))


def account_cost_totals_exactly_once(spark: SparkSession, folder: str) -> DataFrame:
    """``(account, n, total)`` where a line delivered more than once counts once."""
    return count_and_total(valid_costs(distinct_lines(_lines(spark, folder))), "account", "cost")


def cluster_costs_by_account(spark: SparkSession, folder: str, num_files: int = CLUSTER_FILES) -> DataFrame:
    """Write valid records into ``num_files`` sorted files, one file per account; report ``(account, n, n_files)``."""
    path = work_dir(spark, "clustered-costs")
    sink_key_clustered(_records(spark, folder), "account", [F.col("cost").asc()], num_files, path, value="cost")
    return clustered_file_census(spark, path)


def account_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``(account, entry, source_file, byte_offset, file_time, cost, total)``: a statement for each account, every line once."""
    records = distinct_lines(_records(spark, folder, keep=("source_file", "byte_offset", "file_time")))
    return account_statement(records).select("account", "entry", "source_file", "byte_offset", "file_time", "cost", "total")


def account_cost_quantiles_exact(spark: SparkSession, folder: str) -> DataFrame:
    """``(account, n, p50, p90, p99)`` of the valid records."""
    return cost_quantiles(_records(spark, folder))


def cost_quantiles_files(spark: SparkSession, path: str) -> DataFrame:
    """``(account, n, p50, p90, p99)`` of text files of ``account<TAB>cost`` lines; bad lines are skipped."""
    return cost_quantiles(valid_costs(scan_text_lines(spark, path)))


def unusual_costs(spark: SparkSession, folder: str) -> DataFrame:
    """``(source_file, byte_offset, account, cost, low, high)``: records unusually low or high for their account, every line once."""
    return outlying_costs(distinct_lines(_records(spark, folder, keep=("source_file", "byte_offset"))))


QUANTILES = (0.5, 0.9, 0.99)


def approx_cost_quantiles_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """``(account, n, p50, p90, p99)`` over non-NaN costs; each quantile within 1% of rank."""
    records = _records(spark, folder).where(~F.isnan("cost"))
    return approx_quantiles_by(records, "account", "cost", QUANTILES, ("p50", "p90", "p99"))


def sum_by_key_query(spark: SparkSession, folder: str) -> DataFrame:
    """``(account, total)``: the cost sum of each account."""
    return sum_by_key(_records(spark, folder), "account", "cost")


def scan_key_amounts_query(spark: SparkSession, folder: str) -> DataFrame:
    """``(account, cost)`` of every line; fails on a bad line."""
    return strict_costs(_lines(spark, folder), keep=())


# ---------------------------------------------------------------------------
# DuckDB statements of the same results

_GOOD = f"SELECT * FROM ({COST_RECORDS_SQL}) WHERE reason IS NULL"

COST_LINES_QUARANTINE_SQL = (
    f"SELECT source_file, byte_offset, line, reason FROM ({COST_RECORDS_SQL}) WHERE reason IS NOT NULL"
)

SORTED_COSTS_SQL = f"SELECT account, cost, row_number() OVER (ORDER BY account, cost) AS pos FROM ({_GOOD})"

ACCOUNT_COST_TOTALS_SQL = f"SELECT account, count(*) AS n, sum(cost) AS total FROM ({_GOOD}) GROUP BY account"

ACCOUNT_SORTED_COSTS_SQL = f"SELECT account, list_sort(list(cost)) AS costs FROM ({_GOOD}) GROUP BY account"

ACCOUNT_COST_SUMMARY_SQL = (
    "SELECT account, count(*) AS n, min(cost) AS min_cost, max(cost) AS max_cost, sum(cost) AS total, "
    f"sum(cost) / count(*) AS mean FROM ({_GOOD}) GROUP BY account"
)

ACCOUNT_COST_MEDIAN_SQL = (
    "SELECT account, n, cost AS median FROM (SELECT account, cost, "
    "row_number() OVER (PARTITION BY account ORDER BY cost) AS i, count(*) OVER (PARTITION BY account) AS n "
    f"FROM ({_GOOD})) WHERE i = (n + 1) // 2"
)

LOWEST_COSTS_PER_ACCOUNT_SQL = (
    "SELECT account, cost, rank() OVER (PARTITION BY account ORDER BY cost) AS rank "
    f"FROM ({_GOOD}) QUALIFY rank <= {LOWEST_COSTS_K}"
)

TOP_ACCOUNTS_BY_TOTAL_WITH_TIES_SQL = (
    "SELECT account, total, rank() OVER (ORDER BY total DESC) AS rank FROM "
    f"(SELECT account, sum(cost) AS total FROM ({_GOOD}) GROUP BY account) WHERE NOT isnan(total) "
    f"QUALIFY rank <= {TOP_ACCOUNTS_N}"
)

DAILY_ACCOUNT_TOTALS_SQL = (
    "SELECT CAST(timezone('UTC', file_time) AS DATE) AS day, account, count(*) AS n, sum(cost) AS total "
    f"FROM ({_GOOD}) GROUP BY ALL"
)

ACCOUNT_COST_TOTALS_EXACTLY_ONCE_SQL = ACCOUNT_COST_TOTALS_SQL.replace(
    "FROM cost_lines", "FROM (SELECT DISTINCT ON (source_file, byte_offset) * FROM cost_lines)"
)

CLUSTER_COSTS_BY_ACCOUNT_SQL = (
    f"SELECT account, count(*) AS n, CAST(1 AS BIGINT) AS n_files FROM ({_GOOD}) GROUP BY account"
)

GOOD_RECORDS_SQL = f"SELECT source_file, byte_offset, account, cost FROM ({_GOOD})"

SUM_BY_KEY_SQL = f"SELECT account, sum(cost) AS total FROM ({_GOOD}) GROUP BY account"

_GOOD_ONCE = _GOOD.replace("FROM cost_lines", "FROM (SELECT DISTINCT ON (source_file, byte_offset) * FROM cost_lines)")

ACCOUNT_RUNNING_TOTALS_SQL = (
    "SELECT account, row_number() OVER w AS entry, source_file, byte_offset, file_time, cost, CAST(sum(cost) OVER w AS DOUBLE) AS total "
    f"FROM ({_GOOD_ONCE}) WINDOW w AS (PARTITION BY account ORDER BY file_time, source_file, byte_offset)"
)


def _at_percent(percent: int) -> str:
    return f"min(cost) FILTER (i * 100 >= n * {percent})"


_PLACED = "SELECT *, row_number() OVER (PARTITION BY account ORDER BY cost) AS i, count(*) OVER (PARTITION BY account) AS n FROM ({rows})"

ACCOUNT_COST_QUANTILES_EXACT_SQL = (
    f"SELECT account, n, {_at_percent(50)} AS p50, {_at_percent(90)} AS p90, {_at_percent(99)} AS p99 "
    f"FROM ({_PLACED.format(rows=_GOOD)}) GROUP BY account, n"
)

UNUSUAL_COSTS_SQL = (
    "SELECT source_file, byte_offset, account, cost, low, high FROM "
    f"(SELECT * FROM ({_GOOD_ONCE}) WHERE NOT isnan(cost)) JOIN "
    "(SELECT account, q1 - 1.5::DOUBLE * (q3 - q1) AS low, q3 + 1.5::DOUBLE * (q3 - q1) AS high FROM "
    f"(SELECT account, {_at_percent(25)} AS q1, {_at_percent(75)} AS q3 "
    f"FROM ({_PLACED.format(rows=f'SELECT * FROM ({_GOOD_ONCE}) WHERE isfinite(cost)')}) GROUP BY account)) USING (account) "
    "WHERE cost < low OR cost > high"
)
