"""Connected components against union-find, and sketch estimates against exact answers."""

import random

import duckdb
import pytest

from compare import scale_dir
from linetally.operators import connected_components, graph
from linetally.plans import articles, costs, words


def union_find_components(pairs, items):
    parent = {i: i for i in items}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for item, member in pairs:
        if member in first:
            a, b = find(item), find(first[member])
            if a != b:
                parent[max(a, b, key=str.encode)] = min(a, b, key=str.encode)
        else:
            first[member] = item
    return {i: find(i) for i in items}


def test_components_on_chains_and_stars(spark):
    rnd = random.Random(3)
    # Made-up ids: a long chain a0-a1-...-a30 through users, two stars, isolated items.
    pairs = [(f"a{i:02d}", f"u{i}") for i in range(30)] + [(f"a{i + 1:02d}", f"u{i}") for i in range(30)]
    pairs += [(f"s{i}", "hub") for i in range(20)] + [(f"t{i}", f"h{i % 3}") for i in range(12)]
    pairs += [(f"z{i}", f"solo{i}") for i in range(5)]
    rnd.shuffle(pairs)
    items = sorted({p[0] for p in pairs} | {"lonely"})
    edges = spark.createDataFrame(pairs, "item string, member string")
    extra = spark.createDataFrame([(i,) for i in items], "item string")
    found = connected_components(edges, "item", "member", items=extra)
    got = {r.item: r.component for r in found.collect()}
    assert got == union_find_components(pairs, items)


def test_components_of_a_chain_in_falling_order(spark, monkeypatch):
    rounds, one_round = [], graph._one_round
    monkeypatch.setattr(graph, "_one_round", lambda edges: rounds.append(1) or one_round(edges))
    chain = [0, *range(200, 0, -1)]
    found = graph.components_of_links(spark.createDataFrame(list(zip(chain, chain[1:])), "a long, b long"), "a", "b")
    assert sorted(map(tuple, found.collect())) == [(node, 0) for node in range(201)]
    assert len(rounds) <= 20


def test_article_components_match_union_find(spark):
    folder = scale_dir("odd")
    rows = duckdb.sql(f"SELECT line FROM '{folder}/article_user_lines.parquet'").fetchall()
    pairs, items = [], set()
    for (line,) in rows:
        stripped = line.rstrip("\t")
        if line != "" and stripped == "":
            continue
        fields = [""] if line == "" else stripped.split("\t")
        items.add(fields[0])
        pairs += [(fields[0], u) for u in fields[1:] if u != ""]
    got = {r.article_id: r.component for r in articles.article_user_components(spark, folder).collect()}
    assert got == union_find_components(pairs, items)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates_within_tolerance(spark, scale):
    folder = scale_dir(scale)
    exact_words = words.corpus_word_count(spark, folder).count()
    est_words = words.approx_distinct_words(spark, folder).first().distinct_words
    assert abs(est_words - exact_words) <= 0.02 * exact_words
    exact = {r.article_id: r.users for r in articles.article_distinct_users(spark, folder).collect()}
    est = {r.article_id: r.users for r in articles.approx_distinct_users_per_article(spark, folder).collect()}
    assert set(est) == set(exact)
    within = sum(1 for a in exact if abs(est[a] - exact[a]) <= 0.05 * exact[a])
    assert within >= 0.95 * len(exact)
    users = articles.user_article_counts(spark, folder).count()
    assert abs(articles.approx_distinct_users_total(spark, folder).first().users - users) <= 0.02 * users


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, scale):
    folder = scale_dir(scale)
    lists = {r.account: [c for c in r.costs if c == c] for r in costs.account_sorted_costs(spark, folder).collect()}
    for r in costs.approx_cost_quantiles_per_account(spark, folder).collect():
        values = lists[r.account]
        assert r.n == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = max(int((q - 0.01) * r.n), 0), min(int((q + 0.01) * r.n) + 1, r.n - 1)
            assert values[low] <= got <= values[high], (r.account, q)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, scale):
    folder = scale_dir(scale)
    counts = {r.word: r.n for r in words.corpus_word_count(spark, folder).collect()}
    total = sum(counts.values())
    got = {r.word: r.n_est for r in words.approx_heavy_hitter_words(spark, folder).collect()}
    for word, n in counts.items():
        if n >= 0.005 * total:
            assert word in got
        if n < 0.004 * total:
            assert word not in got
    for word, est in got.items():
        assert abs(est - counts[word]) <= 0.001 * total


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_cluster_report_has_one_file_per_account(spark, scale):
    report = costs.cluster_costs_by_account(spark, scale_dir(scale))
    assert report.where("n_files <> 1").count() == 0


def test_heavy_hitter_in_one_long_line(spark):
    # Made-up corpus: every other word is rare, and the frequent one stands in a single line.
    lines = [(" ".join(f"w{i}x{j}" for j in range(98)),) for i in range(1000)] + [(" ".join(["often"] * 2000),)]
    got = {r.word: r.n_est for r in words.heavy_hitter_words(spark.createDataFrame(lines, "line string")).collect()}
    assert set(got) == {"often"} and abs(got["often"] - 2000) <= 100
