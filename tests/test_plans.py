"""Physical-plan shape: partial aggregation, pruned scans, bounded top-N and no Python in the hot path."""

import pytest

from compare import scale_dir
from linetally.plans import articles, costs, keyvalue, words


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_combines_before_the_shuffle(spark):
    plan = words.corpus_word_count(spark, scale_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_scans_read_only_needed_columns(spark):
    df = costs.account_cost_totals(spark, scale_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan


def test_global_top_n_has_no_single_partition_window_over_rows(spark):
    df = words.top_words_with_ties(spark, scale_dir("sf0.001"))
    plan = executed_plan(df)
    assert "TakeOrderedAndProject" in plan or "Subquery" in plan


def test_grouped_top_n_limits_before_the_shuffle(spark):
    df = words.daily_top_words_with_ties(spark, scale_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("query", [words.daily_top_words_with_ties, costs.lowest_costs_per_account])
def test_grouped_top_n_does_not_scan_its_table_again(spark, query):
    # The grouped input was saved once, so the returned plan reads that copy alone.
    assert "parquet" not in query(spark, scale_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString().lower()


@pytest.mark.parametrize(
    "query",
    [words.word_count_job, articles.top_articles_job, costs.sorted_costs_with_quarantine, keyvalue.kv_put_then_get, costs.account_cost_median],
)
def test_no_python_evaluation(spark, query):
    plan = executed_plan(query(spark, scale_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_a_hot_repeated_sort_key_is_split_across_partitions(spark):
    from pyspark.sql import functions as F

    from linetally.operators import with_position

    # A third of the rows share one account and one cost.
    rows = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).alias("account"),
        F.when(F.col("id") % 3 == 0, F.lit(1.0)).otherwise((F.col("id") % 13).cast("double")).alias("cost"),
        "id",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        positioned = with_position(rows, [F.col("account"), F.col("cost")], tie=["id"])
        hot_parts = positioned.where("account = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert hot_parts >= 2
    ordered = [r.pos for r in positioned.orderBy("pos").select("pos").collect()]
    assert ordered == list(range(1, 30_001))


def test_scan_keeps_pushdown_and_pruning(spark):
    from pyspark.sql import functions as F

    from linetally.plans.common import ARTICLE_USER_LINES, table

    lines = table(spark, scale_dir("sf0.01"), ARTICLE_USER_LINES)
    recent = lines.where(F.col("file_time") >= F.lit("2026-12-01").cast("timestamp")).select("line")
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file_time), GreaterThanOrEqual(file_time" in plan
    assert "ReadSchema: struct<line:string,file_time:timestamp>" in plan
