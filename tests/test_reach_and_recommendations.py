"""Greedy cover against plain Python, and recommendations by how many hidden memberships they find; rows are made up."""

import random

import pytest
from pyspark.sql import functions as F

from compare import scale_dir
from linetally.operators import article_users, greedy_cover, recommend_by_walks
from linetally.plans.articles import article_reach_plan, article_recommendations
from linetally.sources import read_table


def cover_one_by_one(pairs, n):
    sets, reached, steps = {}, set(), []
    for item, member in pairs:
        sets.setdefault(item, set()).add(member)
    while sets and len(steps) < n:
        item = min(sets, key=lambda i: (-len(sets[i] - reached), i))
        added = len(sets.pop(item) - reached)
        if not added:
            break
        reached = reached | {m for i, m in pairs if i == item}
        steps.append((len(steps) + 1, item, added, len(reached)))
    return steps


def test_cover_equals_choosing_one_by_one(spark):
    """Overlapping sets with many ties, a member of a third of the sets, and a set with a third of all rows."""
    rnd = random.Random(5)
    pairs = [(f"s{i:02}", rnd.randint(1, 400)) for i in range(70) for _ in range(rnd.randint(1, 30))]
    pairs += [(f"s{i:02}", 0) for i in range(0, 70, 3)] + [("é", m) for m in range(300, 700)] + [("twin", m) for m in range(300, 700)]
    df = spark.createDataFrame([*pairs, *pairs[:50], (None, 1), ("s01", None)], "item string, member int").repartition(3)
    for n in (1, 7, 200):
        found = greedy_cover(df, "item", "member", n)
        assert found.columns == ["step", "item", "added", "reached"]
        assert [tuple(r) for r in found.collect()] == cover_one_by_one(pairs, n)
    assert greedy_cover(df.limit(0), "item", "member", 5).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reach_plan_of_audience_lines(spark, scale):
    lines = read_table(spark, scale_dir(scale), "article_user_lines")
    pairs = {tuple(r) for r in article_users(lines).collect()}
    assert [tuple(r) for r in article_reach_plan(spark, scale_dir(scale)).collect()] == cover_one_by_one(pairs, 100)


def test_recommendations_find_hidden_memberships(spark):
    """Users of eight tastes; one membership of each is hidden. One item has every user, one user has every item."""
    rnd = random.Random(6)
    pairs, hidden = set(), {}
    for user in range(400):
        liked = rnd.sample(range(user % 8 * 10, user % 8 * 10 + 10), 6)
        hidden[user] = liked.pop()
        pairs |= {(item, user) for item in liked} | {(100, user)}
    pairs |= {(item, 999) for item in range(101)}
    df = spark.createDataFrame([*pairs, *list(pairs)[:20], (None, 1), (1, None), (500, 500)], "item int, member int").repartition(3)
    result = recommend_by_walks(df, "item", "member", n=5)
    assert result.columns == ["member", "rank", "item", "visits"]
    rows = result.collect()
    assert not pairs & {(r.item, r.member) for r in rows}
    assert sorted(map(tuple, rows)) == sorted(map(tuple, recommend_by_walks(df.repartition(7), "item", "member", n=5).collect()))
    by_user = {}
    for r in sorted(rows, key=lambda r: r.rank):
        by_user.setdefault(r.member, []).append(r)
    assert set(by_user) == set(range(400))
    for found in by_user.values():
        assert [r.rank for r in found] == list(range(1, len(found) + 1)) and len(found) <= 5
        assert found == sorted(found, key=lambda r: (-r.visits, r.item))
    # Five items of each taste are new to a user, the hidden one among them.
    assert sum(hidden[user] in [r.item for r in found] for user, found in by_user.items()) > 0.9 * 400


def test_members_of_the_same_single_item_share_its_walks(spark):
    """An item's onward ways are drawn once for all its members, not once for each."""
    rnd = random.Random(7)
    pairs = [(0, user) for user in range(300)] + [(item, user) for user in range(200) for item in rnd.sample(range(1, 60), 5)]
    found = recommend_by_walks(spark.createDataFrame(pairs, "item int, member int"), "item", "member", n=5)
    by_user = {user: [] for user in range(200, 300)}
    for r in found.where("member >= 200").orderBy("rank").collect():
        by_user[r.member].append((r.item, r.visits))
    assert len(by_user[200]) == 5 and all(items == by_user[200] for items in by_user.values())


def test_recommendations_of_audience_lines_are_new_to_the_user(spark):
    folder = scale_dir("odd")
    found = article_recommendations(spark, folder)
    known = article_users(read_table(spark, folder, "article_user_lines"))
    assert found.count() > 0 and found.join(known, ["article_id", "user_id"], "left_semi").count() == 0
    assert found.groupBy("user_id").agg(F.max("rank").alias("most")).where("most > 10").count() == 0
