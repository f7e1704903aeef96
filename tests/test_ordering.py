"""Positions, top-N with ties and per-key ordering, checked against brute force on rows built here."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linetally.operators import exact_quantiles, group_sorted_values, top_n_with_ties, with_position
from linetally.plans.costs import lowest_costs, secondary_sort

COUNTS = [5, 4, 4, 4, 2, 1]


@pytest.mark.parametrize(
    "n,expected",
    [(0, []), (1, [5]), (2, [5, 4, 4, 4]), (4, [5, 4, 4, 4]), (5, [5, 4, 4, 4, 2]), (100, [5, 4, 4, 4, 2, 1])],
)
def test_cut_off_keeps_ties(spark, n, expected):
    df = spark.createDataFrame([(f"r{i}", c) for i, c in enumerate(COUNTS)], "id string, n bigint")
    got = top_n_with_ties(df, "n", n).collect()
    assert sorted((r.n for r in got), reverse=True) == expected
    for r in got:
        assert r.rank == 1 + sum(1 for c in COUNTS if c > r.n)


def brute_rank(values, v, descending):
    return 1 + sum(1 for x in values if (x > v if descending else x < v))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(st.sampled_from(["g1", "g2", "g3"]), st.integers(0, 6)), min_size=0, max_size=40),
    n=st.integers(0, 8),
    descending=st.booleans(),
)
def test_grouped_and_global_top_match_brute_force(spark, rows, n, descending):
    df = spark.createDataFrame(rows, "g string, v bigint")
    grouped = sorted((r.g, r.v, r.rank) for r in top_n_with_ties(df, "v", n, by=("g",), descending=descending).collect())
    want = []
    for g in {g for g, _ in rows}:
        values = [v for gg, v in rows if gg == g]
        want += [(g, v, brute_rank(values, v, descending)) for v in values if brute_rank(values, v, descending) <= n]
    assert grouped == sorted(want)
    flat = sorted((r.v, r.rank) for r in top_n_with_ties(df, "v", n, descending=descending).collect())
    values = [v for _, v in rows]
    assert flat == sorted((v, brute_rank(values, v, descending)) for v in values if brute_rank(values, v, descending) <= n)


def test_weighted_rank(spark):
    df = spark.createDataFrame([("a", 1.0, 2), ("a", 2.0, 1), ("a", 3.0, 5)], "g string, v double, w bigint")
    got = sorted((r.v, r.rank) for r in top_n_with_ties(df, "v", 3, by=("g",), descending=False, weight="w").collect())
    assert got == [(1.0, 1), (2.0, 3)]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(words=st.lists(st.text(alphabet="abé一 ", max_size=4), max_size=60), parts=st.integers(1, 5))
def test_positions_are_a_sorted_permutation(spark, words, parts):
    df = spark.createDataFrame([(w,) for w in words], "w string").repartition(parts)
    got = [(r.w, r.pos) for r in with_position(df, [F.col("w").asc()]).collect()]
    assert sorted(p for _, p in got) == list(range(1, len(words) + 1))
    by_pos = [w for w, _ in sorted(got, key=lambda x: x[1])]
    assert by_pos == sorted(words, key=lambda s: s.encode("utf-8"))


def test_utf8_byte_order_not_utf16(spark):
    # U+FF5E sorts before U+1F600 in UTF-8 bytes but after it in UTF-16 code units.
    df = spark.createDataFrame([("\U0001F600", 1.0), ("～", 1.0), ("10", 1.0), ("9", 1.0), ("B", 1.0), ("a", 1.0)], "account string, cost double")
    got = [r.account for r in secondary_sort(df).orderBy("pos").collect()]
    assert got == ["10", "9", "B", "a", "～", "\U0001F600"]


def test_secondary_sort_costs_numeric_nan_last(spark):
    rows = [("a", 10.0), ("a", 9.5), ("a", float("nan")), ("a", -1.0), ("a", 9.5), ("b", 0.0), ("b", -0.0)]
    df = spark.createDataFrame(rows, "account string, cost double")
    got = [(r.account, r.cost) for r in secondary_sort(df).orderBy("pos").collect()]
    assert [c for a, c in got if a == "a"][:4] == [-1.0, 9.5, 9.5, 10.0]
    assert str(got[4][1]) == "nan"
    assert [a for a, _ in got] == ["a"] * 5 + ["b"] * 2


def test_group_sorted_values_and_quantiles(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("xyz"), float(rnd.randint(-5, 5))) for _ in range(200)]
    df = spark.createDataFrame(rows, "account string, cost double")
    lists = {r.account: r.values for r in group_sorted_values(df, "account", "cost").collect()}
    quantiles = {r.account: (r.n, r.median, r.p90) for r in exact_quantiles(df, "account", "cost", {"median": 50, "p90": 90}).collect()}
    for account in "xyz":
        values = sorted(c for a, c in rows if a == account)
        assert lists[account] == values
        assert quantiles[account] == (len(values), values[(len(values) + 1) // 2 - 1], values[-(-len(values) * 9 // 10) - 1])


def test_rows_are_numbered_in_the_order_they_have(spark):
    from linetally.operators import sort_by_metric_desc
    from linetally.operators.ordering import number_sorted

    rows = spark.createDataFrame([("b", 2), ("a", 2), ("c", 9), ("d", -1)], "name string, size int").repartition(3)
    assert sorted((r.pos, r.name) for r in number_sorted(sort_by_metric_desc(rows, "size", "name")).collect()) == [(1, "c"), (2, "a"), (3, "b"), (4, "d")]
    assert sorted((r.pos, r.name) for r in number_sorted(rows.orderBy("name")).collect()) == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]


def test_lowest_costs_keep_ties_and_records(spark):
    rows = [("a", 1.0), ("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 3.0), ("b", -0.0), ("b", 0.0), ("b", 5.0), ("b", 6.0), ("b", 7.0)]
    df = spark.createDataFrame(rows, "account string, cost double")
    got = sorted((r.account, r.cost, r.rank) for r in lowest_costs(df, 3).collect())
    assert got == sorted([("a", 1.0, 1), ("a", 1.0, 1), ("a", 2.0, 3), ("a", 2.0, 3), ("b", -0.0, 1), ("b", 0.0, 1), ("b", 5.0, 3)])
    signs = sorted(str(r.cost) for r in lowest_costs(df, 3).collect() if r.account == "b" and r.cost == 0)
    assert signs == ["-0.0", "0.0"]


def test_expand_counts_makes_one_row_per_unit(spark):
    from linetally.operators import expand_counts

    df = spark.createDataFrame([("a", 1), ("b", 25_003), ("c", 10_000)], "k string, w bigint")
    got = {r.k: r["count"] for r in expand_counts(df, "w").groupBy("k").count().collect()}
    assert got == {"a": 1, "b": 25_003, "c": 10_000}


def test_operators_accept_empty_input(spark):
    from linetally.operators import connected_components, frequent_items

    empty = spark.createDataFrame([], "g string, v bigint")
    assert with_position(empty, [F.col("v").asc()]).count() == 0
    assert top_n_with_ties(empty, "v", 3).count() == 0
    assert top_n_with_ties(empty, "v", 3, by=("g",)).count() == 0
    assert exact_quantiles(spark.createDataFrame([], "account string, cost double"), "account", "cost", {"median": 50}).count() == 0
    no_edges = spark.createDataFrame([], "item string, member string")
    items = spark.createDataFrame([("a",), ("b",)], "item string")
    assert sorted(map(tuple, connected_components(no_edges, "item", "member", items=items).collect())) == [("a", "a"), ("b", "b")]
    words = spark.createDataFrame([], "word string")
    assert frequent_items(words, "word", 0.005).count() == 0
