"""The sort that sets bad cost lines aside; the lines, good and bad, are made up for the test."""

import pytest
from pyspark.sql import functions as F

from linetally.plans.costs import sort_with_quarantine

BAD = {1: ("a", "missing cost"), 2: ("", "missing cost"), 3: (None, "missing cost"), 4: ("b\tn/a", "bad cost"), 5: ("\t", "missing cost")}
GOOD = {6: ("b\t-0.0", "b", 0.0), 7: ("b\t 2d \tnote", "b", 2.0), 8: ("a\tNaN", "a", None), 9: ("a\t1e3", "a", 1000.0), 10: ("\t3", "", 3.0)}


@pytest.fixture(scope="module")
def lines(spark):
    """Odd lines and 9,000 equal ones of one account."""
    odd = [("f", i, line) for i, (line, *_) in {**BAD, **GOOD}.items()]
    hot = spark.range(100, 9100).select(F.lit("g").alias("source_file"), F.col("id").alias("byte_offset"), F.lit("hot\t1.5").alias("line"))
    return spark.createDataFrame(odd, "source_file string, byte_offset bigint, line string").unionByName(hot).repartition(6)


def test_every_line_is_sorted_or_set_aside(spark, lines, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ordered = sort_with_quarantine(lines, f"{scratch}/sorted", f"{scratch}/bad")
        tasks = ordered.where("account = 'hot'").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert ordered.columns == ["account", "cost", "pos"] and tasks > 1

    aside = spark.read.parquet(f"{scratch}/bad")
    assert aside.columns == ["source_file", "byte_offset", "line", "reason"]
    assert {r.byte_offset: (r.line, r.reason) for r in aside.collect()} == BAD

    rows = ordered.orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, 9006))
    first = [(r.account, None if r.cost != r.cost else r.cost) for r in rows[:5]]
    assert first == [("", 3.0), ("a", 1000.0), ("a", None), ("b", 0.0), ("b", 2.0)]
    assert {(r.account, r.cost) for r in rows[5:]} == {("hot", 1.5)}
    written = spark.read.text(f"{scratch}/sorted")
    assert written.count() == 9005 and written.where("value = 'hot\t1.5'").count() == 9000


def test_only_bad_lines_and_no_lines(spark, lines, scratch):
    for name, some in (("bad", lines.where("byte_offset < 6")), ("none", lines.limit(0))):
        assert sort_with_quarantine(some, f"{scratch}/{name}", f"{scratch}/{name}-aside").count() == 0
        assert spark.read.parquet(f"{scratch}/{name}-aside").count() == some.count()
