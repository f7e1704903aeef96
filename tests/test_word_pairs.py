"""Joining totals of keys to rows, and the word pairs that rest on it."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from linetally.operators import join_totals
from linetally.plans.words import collocations


@pytest.mark.parametrize("common_keys", [1, 8, 1000])
def test_totals_join_common_and_other_keys(spark, common_keys):
    """One key with half of the rows, some with a few, a null key and one without a total."""
    df = spark.range(400).select("id", F.when(F.col("id") % 2 == 0, "hot").when(F.col("id") > 20, F.concat(F.lit("k"), F.col("id") % 30)).alias("k"))
    totals = df.groupBy("k").agg(F.count("*").alias("n")).where("k IS NULL OR k <> 'k7'")
    joined = join_totals(df, {"k": ("n", totals)}, 400, common_keys)
    assert sorted(joined.select("k", "id", "n").collect()) == sorted(df.join(totals, "k").select("k", "id", "n").collect())
    assert joined.where("k = 'hot'").count() == 200


@pytest.mark.parametrize("common_keys", [1, 12, 1000])
def test_totals_of_two_keys_join_in_any_mix(spark, common_keys):
    df = spark.range(300).select("id", F.floor(F.sqrt("id")).alias("a"), F.floor(F.sqrt(299 - F.col("id"))).alias("b"))
    by_a, by_b = df.groupBy("a").agg(F.count("*").alias("a_n")), df.groupBy("b").agg(F.count("*").alias("b_n"))
    joined = join_totals(df, {"a": ("a_n", by_a), "b": ("b_n", by_b)}, 300, common_keys)
    columns = ["id", "a", "b", "a_n", "b_n"]
    assert sorted(joined.select(columns).collect()) == sorted(df.join(by_a, "a").join(by_b, "b").select(columns).collect())


def test_rows_of_common_keys_are_not_shuffled(spark):
    df = spark.range(400).select("id", (F.col("id") % 4).alias("k"))
    joined = join_totals(df, {"k": ("n", df.groupBy("k").agg(F.count("*").alias("n")))}, 400)
    shuffled = joined.where("n IS NOT NULL").select(F.spark_partition_id().alias("task"), "k").distinct().groupBy("task").count()
    assert {r["count"] for r in shuffled.collect()} == {4}  # each task still has all keys


def test_word_pairs_keep_empty_words_and_skip_empty_lines(spark):
    lines = spark.createDataFrame([("a b a b",), (" a  b ",), ("b",), ("",), ("  ",), (None,), ("a b",)], "line string")
    found = {(r.first, r.second): (r.n, r.first_n, r.second_n, round(r.lift, 9)) for r in collocations(lines).collect()}
    pairs = [("a", "b"), ("b", "a"), ("a", "b"), ("", "a"), ("a", ""), ("", "b"), ("a", "b")]
    firsts, seconds = Counter(a for a, _ in pairs), Counter(b for _, b in pairs)
    assert found == {(a, b): (n, firsts[a], seconds[b], round(n * 7 / (firsts[a] * seconds[b]), 9)) for (a, b), n in Counter(pairs).items()}
    assert collocations(lines.where("line = 'b'")).count() == 0
